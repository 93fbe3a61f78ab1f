-- prefix: components_prefix
SELECT node, component FROM comp
