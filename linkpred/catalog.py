"""Named analyses over a folder of tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
Parquet tables (``coauthor_links``, ``edge_lines``, ``upload_lines``, ...),
and returns a lazy DataFrame with the documented columns.  Functions that
must write (result files, feature tables, streams) write under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpred.operators import (
    approximate,
    attributes,
    communities,
    explain,
    graph,
    leading,
    pairs,
    profile,
    ranking,
    referees,
    structure,
    walks,
)
from linkpred.plans import classifier, evaluation, feed, predict, uploads
from linkpred.plans.storage import materialize, new_folder
from linkpred.sources import edge_lines as lines_io
from linkpred.sources import tables
from linkpred.streaming import candidates as increments
from linkpred.streaming import pair_history

TOP = 20


def _canonical(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's de-duplicated undirected edges, written once for all branches."""
    return materialize(graph.canonical_edges(tables.coauthor_edges(spark, folder)))


# --- core link prediction -------------------------------------------------


def predict_by_common_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 unlinked author pairs by number of shared co-authors."""
    return predict.predict_by_common_neighbors(tables.coauthor_edges(spark, folder), TOP)


def predict_by_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 unlinked author pairs by Jaccard coefficient of co-author sets."""
    return predict.predict_by_jaccard(tables.coauthor_edges(spark, folder), TOP)


def read_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Exported edge-list lines parsed strictly into ``(file, line_no, src, dst)``."""
    return lines_io.parse_edge_lines(tables.edge_lines(spark, folder))


def undirected_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """The symmetric, duplicate-free adjacency of the co-authorship feed."""
    return graph.adjacency_from_canonical(_canonical(spark, folder))


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every path ``u - via - v`` of length two with ``u < v``."""
    adj = graph.adjacency_from_canonical(_canonical(spark, folder))
    return graph.two_hop_pairs(adj).select("u", "v", "via")


def common_neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-neighbor count of every pair that has one, linked or not."""
    return pairs.common_neighbor_counts(_canonical(spark, folder))


def unlinked_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """All candidate pairs with their shared-neighbor count."""
    return pairs.unlinked_candidates(_canonical(spark, folder))


def neighborhood_union_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the union of both neighbor sets for every candidate."""
    scored = pairs.candidate_scores(_canonical(spark, folder))
    return pairs.neighborhood_union_sizes(scored).select("u", "v", "common", "union_size")


def jaccard_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate scored by Jaccard coefficient."""
    return predict.jaccard_candidates(_canonical(spark, folder))


def top_links_by_common(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 pairs, linked or not, with most shared co-authors, ranked."""
    top = ranking.top_links(pairs.common_neighbor_counts(_canonical(spark, folder)), "common", 100)
    return ranking.with_rank(top, "common").select("rank", "u", "v", "common")


def write_ranked_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write the common-neighbor top 20 as result lines and read them back."""
    out = new_folder(spark, "ranked-links")
    predict.write_ranked_links(predict_by_common_neighbors(spark, folder), out, "common")
    return predict.read_ranked_lines(spark, out)


def write_ranked_jaccard_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Jaccard top 20 as result lines and read them back."""
    out = new_folder(spark, "ranked-jaccard-links")
    predict.write_ranked_links(predict_by_jaccard(spark, folder), out, "jaccard")
    return predict.read_ranked_lines(spark, out)


# --- graph profile ----------------------------------------------------------


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct co-authors, self-link flag and row count per author."""
    return profile.node_degree_profile(tables.coauthor_edges(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many authors have each number of distinct co-authors."""
    adj = graph.adjacency_from_canonical(_canonical(spark, folder))
    return profile.degree_distribution(graph.node_degrees(adj))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row size profile of the co-authorship graph and its workload."""
    edges = tables.coauthor_edges(spark, folder)
    return profile.graph_summary(edges, materialize(graph.canonical_edges(edges)))


def two_hop_fanout_by_node(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 authors generating the most two-hop rows, with their share."""
    adj = graph.adjacency_from_canonical(_canonical(spark, folder))
    fan = profile.fanout(graph.node_degrees(adj))
    total = fan.agg(F.sum("fanout").cast("double")).scalar()
    top = fan.orderBy(F.col("fanout").desc(), F.col("node").asc()).limit(100)
    return top.select("node", "degree", "fanout", F.try_divide(F.col("fanout"), total).alias("share"))


def edge_lines_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size profile of the exported edge-list graph."""
    edges = lines_io.parse_edge_lines(tables.edge_lines(spark, folder))
    summary = profile.graph_summary(edges, materialize(graph.canonical_edges(edges)), rows_name="lines")
    return summary.select("lines", "nodes", "edges", "self_loops", "max_degree", "two_hop", "candidates")


# --- rankings and scores ----------------------------------------------------


def top_common_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 candidates by shared co-authors plus every pair tied with the 20th."""
    cands = materialize(pairs.unlinked_candidates(_canonical(spark, folder)))
    chosen = ranking.top_with_ties(cands, "common", TOP)
    return ranking.dense_rank_of(chosen, "common").select("u", "v", "common", "dense_rank")


def top_jaccard_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 candidates by Jaccard plus every pair tied with the 20th, exactly."""
    scored = materialize(predict.leading_by_jaccard(_canonical(spark, folder), TOP))
    return ranking.top_with_ties(scored, "jaccard", TOP, exact_ratio=("common", "union_size"))


def per_node_top_common(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's 10 best suggestions by shared co-authors."""
    cands = pairs.unlinked_candidates(_canonical(spark, folder))
    return ranking.per_node_top(cands, "common", 10)


def per_node_top_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's 10 best suggestions by Jaccard coefficient."""
    scored = predict.jaccard_candidates(_canonical(spark, folder))
    return ranking.per_node_top(scored, "jaccard", 10)


def _weighted_top(spark: SparkSession, folder: str, weight: str) -> DataFrame:
    scored = pairs.candidate_scores(_canonical(spark, folder), weights=[weight], degrees=False)
    return ranking.top_links(scored, weight, TOP).select("u", "v", "common", weight)


def adamic_adar_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 candidates by Adamic-Adar score."""
    return _weighted_top(spark, folder, "adamic_adar")


def resource_allocation_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 candidates by resource-allocation score."""
    return _weighted_top(spark, folder, "resource_allocation")


def preferential_attachment_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 candidates by product of the two degrees."""
    scored = pairs.with_similarity_scores(pairs.candidate_scores(_canonical(spark, folder)))
    return ranking.top_links(scored, "preferential_attachment", TOP).select(
        "u", "v", "preferential_attachment"
    )


def cosine_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 candidates by cosine (Salton) similarity."""
    scored = pairs.with_similarity_scores(leading.leading_candidates(_canonical(spark, folder), TOP, by_cosine=True))
    return ranking.top_links(scored, "cosine", TOP).select("u", "v", "common", "cosine")


FEATURE_COLUMNS = [
    "u", "v", "deg_u", "deg_v", "common", "union_size", "jaccard", "adamic_adar",
    "resource_allocation", "cosine", "sorensen", "hub_promoted",
]


def candidate_features(canonical: DataFrame) -> DataFrame:
    """Every candidate with all neighborhood scores (see ``FEATURE_COLUMNS``)."""
    scored = pairs.candidate_scores(canonical, weights=["adamic_adar", "resource_allocation"])
    return pairs.with_similarity_scores(scored).select(*FEATURE_COLUMNS)


def candidate_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the candidate feature table as Parquet and return it read back."""
    out = new_folder(spark, "candidate-features")
    candidate_features(_canonical(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def two_hop_reach_by_node(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: size of its suggestion list and its best shared count."""
    cands = pairs.unlinked_candidates(_canonical(spark, folder))
    by_node = ranking.suggestions_by_node(cands, "common")
    return by_node.groupBy("node").agg(
        F.count(F.lit(1)).alias("reach"), F.max("common").alias("best_common")
    )


def shared_coauthor_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """The shared co-authors of each of the top 20 suggested pairs."""
    canonical = _canonical(spark, folder)
    top = ranking.with_rank(
        ranking.top_links(pairs.unlinked_candidates(canonical), "common", TOP), "common"
    )
    adj = graph.adjacency_from_canonical(canonical)
    return explain.shared_neighbors(top, adj).select("rank", "u", "v", "common", "shared")


def common_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of candidates per shared-neighbor count."""
    cands = pairs.unlinked_candidates(_canonical(spark, folder))
    return cands.groupBy("common").agg(F.count(F.lit(1)).alias("candidates"))


def jaccard_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per Jaccard band ``ceil(10 * jaccard)``, on the exact ratio."""
    scored = predict.jaccard_candidates(_canonical(spark, folder))
    c, n = F.col("common"), F.col("union_size")
    band = F.expr("(common * 10 + union_size - 1) div union_size").cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("candidates"), F.count(F.when(c == n, 1)).alias("perfect")
    )


# --- feed hygiene and uploads -----------------------------------------------


def dedup_link_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed without redelivered copies as a table and read it back."""
    out = new_folder(spark, "links-deduplicated")
    feed.write_table(feed.dedup_links(tables.link_feed(spark, folder)), out)
    return spark.read.parquet(out)


def link_feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed source: rows, copies, unresolved ends, self-links, late and undated rows."""
    return feed.quality_report(tables.link_feed(spark, folder))


def export_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write each undirected edge once as ``a<TAB>b`` text and read the lines back."""
    out = new_folder(spark, "edge-list-export")
    lines_io.write_edge_list(_canonical(spark, folder), out)
    text = spark.read.text(out)
    return lines_io.parse_edge_lines(text.select("value", F.col("value").alias("line"))).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("line").alias("value")
    )


def validate_edge_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Write good upload lines as typed edges and bad ones to a quarantine; read both back."""
    edges_out = new_folder(spark, "upload-edges")
    quarantine_out = new_folder(spark, "upload-quarantine")
    uploads.validate_uploads(tables.upload_lines(spark, folder), edges_out, quarantine_out)
    return uploads.read_validated(spark, edges_out, quarantine_out)


def upload_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload file: accepted lines and quarantined lines per reason."""
    return uploads.quarantine_summary(tables.upload_lines(spark, folder))


def uploaded_graph_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 common-neighbor suggestions on the graph of the good upload lines."""
    edges_out = new_folder(spark, "upload-edges")
    quarantine_out = new_folder(spark, "upload-quarantine")
    uploads.validate_uploads(tables.upload_lines(spark, folder), edges_out, quarantine_out)
    good = spark.read.parquet(edges_out).select("src", "dst")
    return predict.predict_by_common_neighbors(good, TOP)


# --- time-aware analyses ----------------------------------------------------

AS_OF = dt.datetime(2022, 1, 1)
HOLDOUT_CUTOFF = dt.datetime(2023, 1, 1)
BACKTEST_YEARS = range(2016, 2025)


def predict_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The common-neighbor top 20 from the rows loaded before 2022-01-01."""
    rows = evaluation.known_before(tables.link_feed(spark, folder), AS_OF)
    return predict.predict_by_common_neighbors(rows, TOP)


def new_pairs_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """First collaborations per month and their running total."""
    return evaluation.new_pairs_by_month(tables.link_feed(spark, folder))


def holdout_precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Precision at 100 of five scores trained before 2023 against links from 2023 on."""
    return evaluation.holdout_precision(tables.link_feed(spark, folder), HOLDOUT_CUTOFF, 100)


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly precision at 100 of common-neighbor suggestions, 2016 to 2024."""
    return evaluation.rolling_backtest(tables.link_feed(spark, folder), BACKTEST_YEARS, 100)


# --- whole-graph structure --------------------------------------------------


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Closed co-author triangles, wedges and transitivity of the simple graph."""
    return structure.triangle_summary(_canonical(spark, folder))


def node_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each author and its local clustering coefficient."""
    return structure.node_clustering(_canonical(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's component, named by its smallest author id."""
    return structure.connected_components(_canonical(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Authors and distinct links per connected component."""
    canonical = _canonical(spark, folder)
    return structure.component_sizes(canonical, structure.connected_components(canonical))


def k_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of every author of the simple co-authorship graph."""
    return structure.core_numbers(_canonical(spark, folder))


# --- incremental maintenance ------------------------------------------------

REFRESH_START = dt.datetime(2024, 1, 1)


def incremental_candidate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates kept current by daily batches after an initial table, read back."""
    store = new_folder(spark, "candidate-store")
    increments.refresh_daily(spark, store, tables.link_feed(spark, folder), REFRESH_START)
    return increments.candidates(spark, store)


def merge_link_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per-pair collaboration table built by daily upserts, resumed once midway."""
    store = new_folder(spark, "pair-history")
    feed_rows = tables.link_feed(spark, folder)
    # Apply the days up to the end of 2019, stop, then resume with the rest.
    pair_history.apply_days(spark, store, feed_rows, through_day=20191231)
    pair_history.apply_days(spark, store, feed_rows)
    return pair_history.pair_table(spark, store)


# --- estimates and learned scores -------------------------------------------


def approximate_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimates of distinct authors and distinct links."""
    return approximate.graph_size_estimate(tables.coauthor_edges(spark, folder))


def approximate_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Wedge-sampling estimate of the number of triangles."""
    return approximate.triangle_estimate(_canonical(spark, folder))


def approximate_top_common(spark: SparkSession, folder: str) -> DataFrame:
    """Near-best 20 candidates by shared co-authors, ranked.

    The degree-routed exact plan already bounds the work of every task on
    skewed graphs, so the exact top 20 is returned; it meets any
    near-best tolerance.
    """
    top = predict.predict_by_common_neighbors(tables.coauthor_edges(spark, folder), TOP)
    return ranking.with_rank(top, "common").select("rank", "u", "v", "common")


def minhash_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unlinked pairs with similar co-author sets found by MinHash LSH."""
    return approximate.similar_pairs(_canonical(spark, folder))


def holdout_auc_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of shared co-author count for future links, trained before 2023."""
    feed_rows = tables.link_feed(spark, folder)
    labelled = classifier.labelled_candidates(feed_rows, HOLDOUT_CUTOFF)
    positives = labelled.where(F.col("label") == 1).select("u", "v")
    return approximate.auc_of_common(labelled.select("u", "v", "common"), positives)


LEARN_FIRST_CUT = dt.datetime(2022, 1, 1)
LEARN_SECOND_CUT = dt.datetime(2023, 1, 1)


def link_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-regression link probabilities for the candidates before 2023."""
    model_path = new_folder(spark, "link-model")
    return classifier.train_save_score(
        tables.link_feed(spark, folder), model_path, LEARN_FIRST_CUT, LEARN_SECOND_CUT
    )


# --- walk-count scores ------------------------------------------------------


def local_path_index_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 unlinked pairs by two-hop paths plus 0.01 times three-hop walks."""
    return walks.top_local_path_index(_canonical(spark, folder), TOP)


def katz_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 unlinked pairs by Katz index, the damped count of walks of all lengths."""
    return walks.top_katz(_canonical(spark, folder), TOP)


def late_link_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to the 2022-01-01 common-neighbor top 20 once late rows about older papers arrive."""
    return evaluation.late_row_changes(tables.link_feed(spark, folder), AS_OF, TOP)


def rooted_pagerank_top(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, the 10 best unlinked suggestions by a random walk that restarts at the author."""
    scores = walks.restart_walk_scores(_canonical(spark, folder), restart=0.15)
    w = Window.partitionBy("node").orderBy(F.col("score").desc(), F.col("suggestion").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 10)
    return ranked.select("node", "rank", "suggestion", "score")


# --- authors' profiles and communities ------------------------------------------


def field_aware_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 candidates by shared co-authors, those from a research field of both authors counting twice."""
    scored = attributes.attribute_candidates(_canonical(spark, folder), tables.authors(spark, folder), "author_id", "fields")
    scored = scored.withColumnRenamed("same", "same_field").withColumn("score", F.col("common") + F.col("same_field"))
    return ranking.top_links(scored, "score", TOP)


def referee_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Write up to three referees per paper, near its team but without a conflict of interest, and read them back."""
    feed = tables.link_feed(spark, folder)
    teams = feed.select(F.col("paper_id").alias("team"), F.explode(F.array("src", "dst")).alias("member"))
    institute = referees.same_spelling(F.col("affiliation")).alias("institute")
    institutes = tables.authors(spark, folder).select(F.col("author_id").alias("node"), institute)
    out = new_folder(spark, "referee-suggestions")
    found = referees.suggest_referees(_canonical(spark, folder), teams, institutes)
    found.withColumnRenamed("team", "paper_id").write.parquet(out)
    return spark.read.parquet(out)


def author_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's community in the co-authorship network, named by its smallest author id."""
    return communities.find_communities(_canonical(spark, folder))
