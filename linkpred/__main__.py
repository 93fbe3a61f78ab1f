"""Command-line entry: ``python -m linkpred <job> --input IN --output OUT --limit N``."""

from linkpred.plans.jobs import main

raise SystemExit(main())
