"""Book corpus jobs: ingestion, word counts, TF-IDF vectorization and topic clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
)

from quern.functions.arrays import collect_in_order, collect_sparse
from quern.models.canopies import canopy_centres, canopy_members, validate_thresholds
from quern.models.clustering import (
    Centres,
    ClusteringConfig,
    cluster_densities,
    cached_by_key,
    kmeans,
    assign_clusters,
)
from quern.operators.lookup import Lookup
from quern.operators.ordering import top_k_per_group
from quern.operators.text import tokenize_alphabetic, filter_and_cap_counts, count_words
from quern.operators.tfidf import (
    count_terms,
    number_features,
    relative_tfidf,
    term_dictionary,
    with_sparse_vectors,
)
from quern.runtime import (
    create_local_df,
    materialize,
    repartition_if_small,
    run_concurrently,
)
from quern.sources.files import read_corpus
from quern.sources.outputs import JobOutputs
from quern.sources.tables import read_table

BOOK_KEY = "file_name"
DISTANCE_MEASURES = ["cosine", "euclidean", "manhattan"]
CLUSTERING_STAGES = ["vectors", "canopies", "kmeans", "report"]
# Cosine distance thresholds: a book within LOOSE of a centre joins its canopy; within TIGHT it cannot become a centre.
LOOSE, TIGHT = 0.97, 0.95


def folder_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the UTF-8 files in the ``source`` directory into one table of file names, raw text and line counts."""
    line_counts_df = (
        read_corpus(spark, source, whole_file=False)
        .groupBy(BOOK_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    corpus_df = (
        read_corpus(spark, source)
        .join(line_counts_df, BOOK_KEY, "left")
        .fillna(0, ["line_count"])
    )
    return JobOutputs(spark, output).table("corpus", corpus_df)


def word_counts(
    spark: SparkSession, source: str, output: str | None = None, raw: bool = False
) -> DataFrame:
    """Return capped word counts and write them as text. Numbers share one token and rare words are dropped."""
    books_df = (
        read_corpus(spark, source, whole_file=False)
        if raw
        else read_table(spark, source, "books")
    )
    counts_df = materialize(
        filter_and_cap_counts(
            count_words(repartition_if_small(books_df.select("text")))
        )
    )
    JobOutputs(spark, output).text("word_counts", counts_df)
    return counts_df


def tfidf_vectors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return TF-IDF weights per book and term. Writes one sparse vector per book and the term dictionary."""
    weights_df = _write_vectors(
        read_table(spark, source, "books"), JobOutputs(spark, output)
    )
    return weights_df.select(BOOK_KEY, "term", "occurrences", "weight")


def canopies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loose: float = LOOSE,
    tight: float = TIGHT,
) -> DataFrame:
    """Return each book's canopy memberships and distance to the nearest centre. Writes the canopy centres."""
    validate_thresholds(loose, tight)
    with cached_by_key(_build_vectors(spark, source), BOOK_KEY) as vectors_df:
        centres_df = JobOutputs(spark, output).table(
            "canopy_centres", canopy_centres(vectors_df, BOOK_KEY, tight)
        )
        grouped_by_book = canopy_members(
            vectors_df, centres_df, BOOK_KEY, loose
        ).groupBy(BOOK_KEY)
        return materialize(
            grouped_by_book.agg(
                bool_or(col(BOOK_KEY) == col("centre")).alias("is_centre"),
                sort_array(collect_list("centre")).alias("canopies"),
                F.min("distance").alias("nearest_distance"),
            )
        )


def clustering(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 10,
    start_at: str = "vectors",
) -> DataFrame:
    """Cluster books by topic: vectorize, build canopies, run cosine k-means seeded from the largest ones, and report.

    Each stage reads the previous stage's results from ``output``, so ``start_at`` can resume a run from any of the
    ``CLUSTERING_STAGES``. Returns each book with its cluster, its distance to the centroid, and the centroid's
    highest-weighted terms.
    """
    outputs = JobOutputs(spark, output)
    stages = CLUSTERING_STAGES[CLUSTERING_STAGES.index(start_at) :]
    if "vectors" in stages:
        _write_vectors(read_table(spark, source, "books"), outputs)
    with cached_by_key(
        outputs.read("vectors").filter(size("features") > 0), BOOK_KEY
    ) as vectors_df:
        if "canopies" in stages:
            centres_df = canopy_centres(vectors_df, BOOK_KEY, TIGHT)
            sizes_df = (
                canopy_members(vectors_df, centres_df, BOOK_KEY, LOOSE)
                .groupBy("centre")
                .count()
                .toDF(BOOK_KEY, "members")
            )
            outputs.table("canopy_centres", centres_df.join(sizes_df, BOOK_KEY))
        if "kmeans" in stages:
            largest_canopies = (
                outputs.read("canopy_centres")
                .orderBy(desc("members"), BOOK_KEY)
                .select(BOOK_KEY)
                .take(k)
            )
            centroids, _ = kmeans(
                vectors_df,
                BOOK_KEY,
                [name for (name,) in largest_canopies],
                [ClusteringConfig("cosine", k)],
            )
            assignments_df = assign_clusters(vectors_df, BOOK_KEY, centroids).select(
                BOOK_KEY, "cluster"
            )
            outputs.tables(
                final_centres=centroids.entries().drop("run"),
                assigned_books=assignments_df,
            )
        return _report_clusters(vectors_df, k, outputs)


def clusters_by_distance(
    spark: SparkSession, source: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Run k-means with each distance measure, seeded from the first ``k`` books. Writes the final centroids."""
    measure = get(lit(DISTANCE_MEASURES), col("run")).alias("measure")
    with cached_by_key(_build_vectors(spark, source), BOOK_KEY) as vectors_df:
        centroids, iterations = kmeans(
            vectors_df,
            BOOK_KEY,
            _get_first_book_names(vectors_df, k),
            [ClusteringConfig(name, k) for name in DISTANCE_MEASURES],
        )
        assignments_df = materialize(assign_clusters(vectors_df, BOOK_KEY, centroids))
    JobOutputs(spark, output).table(
        "final_centres",
        centroids.entries().select(measure, "cluster", "position", "value"),
    )
    return assignments_df.select(
        measure,
        BOOK_KEY,
        "cluster",
        "distance",
        get(lit(iterations), col("run")).alias("rounds"),
    )


def cluster_count_sweep(
    spark: SparkSession, source: str, largest_k: int = 10
) -> DataFrame:
    """Compute inter- and intra-cluster density of cosine k-means for each k, to help choose the number of clusters."""
    configs = [ClusteringConfig("cosine", k) for k in range(1, largest_k + 1)]
    with cached_by_key(_build_vectors(spark, source), BOOK_KEY) as vectors_df:
        centroids, _ = kmeans(
            vectors_df, BOOK_KEY, _get_first_book_names(vectors_df, largest_k), configs
        )
        rows = [
            (config.k, *densities)
            for config, densities in zip(
                configs, cluster_densities(vectors_df, BOOK_KEY, centroids)
            )
        ]
    return create_local_df(
        spark, rows, "k INT, clusters INT, inter_density DOUBLE, intra_density DOUBLE"
    )


def _compute_tfidf_weights(books: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return TF-IDF weights per book and term, and the dictionary that indexes the terms in sorted order."""
    term_counts_df, book_count = run_concurrently(
        books.sparkSession,
        lambda: materialize(
            count_terms(
                repartition_if_small(books),
                [BOOK_KEY],
                tokenize_alphabetic("text"),
                min_length=1,
            )
        ),
        books.count,
    )
    dictionary = number_features(term_dictionary(term_counts_df), ["term"])
    return relative_tfidf(term_counts_df, BOOK_KEY, dictionary, book_count), dictionary


def _build_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Build sparse TF-IDF vectors. Books with no positive weight cannot be clustered and are excluded."""
    weights_df, _ = _compute_tfidf_weights(read_table(spark, source, "books"))
    features = collect_sparse("position", "weight").alias("features")
    return weights_df.filter("weight > 0").groupBy(BOOK_KEY).agg(features)


def _write_vectors(books: DataFrame, outputs: JobOutputs) -> DataFrame:
    weights_df, dictionary = _compute_tfidf_weights(books)
    vectors_df = with_sparse_vectors(
        books.select(BOOK_KEY), weights_df.filter("weight > 0"), [BOOK_KEY]
    )
    outputs.tables(vectors=vectors_df, dictionary=dictionary.table)
    return weights_df


def _get_first_book_names(vectors: DataFrame, count: int) -> list[str]:
    return [name for (name,) in vectors.select(BOOK_KEY).orderBy(BOOK_KEY).take(count)]


def _report_clusters(
    vectors: DataFrame, k: int, outputs: JobOutputs, terms: int = 20
) -> DataFrame:
    assignments_df = outputs.read("assigned_books")
    entries_df = vectors.join(assignments_df, BOOK_KEY).select(
        col("cluster").alias("slot"), inline("features")
    )
    # A cluster's vector sum has the same direction as its centroid, so cosine distances and top terms are identical.
    cluster_sums = Centres.from_entries([ClusteringConfig("cosine", k)], entries_df)
    top_features_df = top_k_per_group(
        cluster_sums.entries(), ["cluster"], [desc("value"), "position"], terms
    )
    ranked_terms_df = outputs.read("dictionary").join(
        broadcast(top_features_df), "position"
    )
    top_terms_df = ranked_terms_df.groupBy("cluster").agg(
        collect_in_order("rank", "term").alias("top_terms")
    )
    sizes_df = assignments_df.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    clusters_df = materialize(sizes_df.join(top_terms_df, "cluster"))
    outputs.reports(
        report=clusters_df.withColumn("top_terms", array_join("top_terms", " "))
    )
    books_df = (
        cluster_sums.distances(vectors, BOOK_KEY)
        .join(assignments_df, BOOK_KEY)
        .join(broadcast(clusters_df), "cluster")
    )
    centroid_distance = expr("distances[0][cluster] AS distance")
    return materialize(
        books_df.select(
            BOOK_KEY, "cluster", "cluster_size", centroid_distance, "top_terms"
        )
    )
