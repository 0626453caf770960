"""Sexism detection jobs for social media posts, provided as train, dev and test files.

Posts are deduplicated by id. Models are trained on the labelled posts in the train and dev splits.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    repeat,
    substr,
    substring_index,
    upper,
    when,
)

from quern.functions.arrays import sparse_to_vector
from quern.functions.labels import encode_labels
from quern.functions.numeric import activate
from quern.functions.strings import find
from quern.models.bayes import BayesClassifier, term_log_odds, with_posterior
from quern.models.examples import (
    ExampleDataset,
    held_out_by_fold,
    tfidf_examples,
    training_sizes,
)
from quern.models.explain import explain_sequences
from quern.models.forests import TEXT_FOREST, forest_scores
from quern.models.margins import HINGE, fit_margins, fit_naive_bayes
from quern.models.oversampling import oversample_minority
from quern.models.pretrained import classify_text, write_model_files
from quern.models.text_networks import Convolutional, Recurrent
from quern.models.training import (
    HISTORY_COLUMNS,
    Epoch,
    Model,
    Steps,
    pack_rows,
    train,
    with_held_out_predictions,
    with_predictions,
)
from quern.operators import text
from quern.operators.alignment import union_tagged
from quern.operators.cleaning import count_duplicates
from quern.operators.lookup import Lookup
from quern.operators.metrics import (
    BINARY_METRICS,
    CONFUSION_COUNTS,
    average_history,
    binary_metrics,
    classification_report,
    average_metrics,
    rule_metrics,
    summarize_runs,
)
from quern.operators.ordering import shuffle_rows
from quern.operators.profiling import describe_categorical, value_counts
from quern.operators.sequences import UNKNOWN_ID, WordIndex
from quern.operators.splitting import assign_folds
from quern.operators.tfidf import (
    Vocabulary,
    count_terms,
    multi_hot,
    number_features,
    with_sparse_vectors,
)
from quern.runtime import (
    map_concurrently,
    create_local_df,
    materialize,
    materialize_and_clean_shuffles,
    get_parallelism,
    run_concurrently,
    union_all,
)
from quern.sources.files import read_named_columns
from quern.sources.outputs import JobOutputs
from quern.sources.tables import SCHEMAS, read_table

POST_ID = "rewire_id"
LABEL = "label_sexist"
CLASSES = ["not sexist", "sexist"]
TRAINING_SPLITS = ["train", "dev"]
FOLDS = 10
MAX_TERMS = 5000
VECTORS_PER_TASK = 100_000
# Probability thresholds for flagging a post: the default, and a lower one that improves minority-class recall.
FLAG_THRESHOLDS = {"flagged": 0.5, "flagged_for_recall": 0.3}
NETWORK_THRESHOLD = 0.8
NETWORK_STEPS = Steps(rate=0.003, batch_rows=32)
NETWORK_EPOCHS = {"convolutional": 10, "recurrent": 5}


def label_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return label and category counts and proportions for each split, including duplicate rows."""
    return value_counts(
        read_table(spark, source, "posts"), [LABEL, "label_category"], ["split"]
    )


def describe_text_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return the non-null, null and distinct counts and the most frequent value of each column."""
    raw_posts = read_table(spark, source, "posts")
    return describe_categorical(raw_posts, raw_posts.columns)


def string_columns(spark: SparkSession, source: str) -> DataFrame:
    """Slice, case-convert, split, replace, search, compare and repeat post text using only column expressions."""
    text_col = col("text")
    return _deduplicate_posts(
        read_table(spark, source, "posts").select(POST_ID, "text")
    ).select(
        POST_ID,
        length(text_col).alias("chars"),
        substr(text_col, lit(2)).alias("tail"),
        upper(text_col).alias("upper_text"),
        lower(text_col).alias("lower_text"),
        F.split(text_col, " ").alias("pieces"),
        F.replace(text_col, lit("is"), lit("at")).alias("replaced"),
        find(text_col, "a").alias("a_at"),
        text_col.contains("This").alias("has_this"),
        (text_col < "That").alias("before_that"),
        repeat(concat(substring_index(text_col, " ", 1), lit(" ")), 3).alias("echo"),
    )


def top_ngrams(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 unigrams and top 10 bigrams per class from the raw text of the train split."""
    posts = _deduplicate_posts(
        read_table(spark, source, "posts").filter(
            (col("split") == "train") & col(LABEL).isNotNull()
        )
    )
    return text.top_ngrams(
        posts.select(col(LABEL).alias("label"), "text"),
        "text",
        ["label"],
        {1: 20, 2: 10},
    )


def top_domains(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequently linked domains in the train and dev posts."""
    posts = _deduplicate_posts(
        read_table(spark, source, "posts").filter(col("split").isin(TRAINING_SPLITS))
    )
    links = text.extract_domains(
        posts, POST_ID, "text", read_table(spark, source, "lexicon")
    )
    return text.top_domains(links, POST_ID, k).withColumnRenamed(
        "documents", "post_count"
    )


def clean_text(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lowercase: bool = True,
    remove_links: bool = True,
    remove_stop_words: bool = True,
    lemmatize: bool = True,
) -> DataFrame:
    """Return each post's cleaned tokens and linked domains, and write duplicate counts to ``repeated_rows``."""
    raw_posts = read_table(spark, source, "posts")
    JobOutputs(spark, output).table(
        "repeated_rows", count_duplicates(raw_posts, [POST_ID, "text"])
    )
    options = text.CleaningOptions(
        lowercase, remove_links, remove_stop_words, lemmatize
    )
    cleaned = _clean_posts(
        raw_posts,
        read_table(spark, source, "lexicon"),
        with_domains=True,
        steps=options,
    )
    return cleaned.select(POST_ID, "split", "tokens", "domains")


def shuffled_folds(spark: SparkSession, source: str) -> DataFrame:
    """Deterministically shuffle the labelled train and dev posts and assign them to ten stratified folds."""
    labelled = read_table(spark, source, "posts").filter(
        col("split").isin(TRAINING_SPLITS) & col(LABEL).isNotNull()
    )
    shuffled = shuffle_rows(
        _deduplicate_posts(labelled).select(
            POST_ID, "split", col(LABEL).alias("label")
        ),
        POST_ID,
    )
    return assign_folds(shuffled, POST_ID, FOLDS, ["label"])


def feature_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return TF-IDF and linked-domain features fitted on the training posts, one row per post and non-zero feature.

    Also writes one ``pyspark.ml`` sparse vector per post, along with the feature name for each vector index.
    """
    raw_posts = read_table(spark, source, "posts")
    lexicon = read_table(spark, source, "lexicon")
    posts = materialize(_clean_posts(raw_posts, lexicon, with_domains=True))
    term_counts = count_terms(posts, [POST_ID, "is_training"])
    training_posts = posts.filter("is_training")
    vocabulary, domains = run_concurrently(
        spark,
        lambda: Vocabulary.fit(
            term_counts.filter("is_training"), training_posts.count(), MAX_TERMS
        ),
        lambda: Lookup.of(
            training_posts.select(explode("domains").alias("feature")).distinct()
        ),
    )
    feature_col = col("term").alias("feature")
    value_col = col("weight").alias("value")
    features_by_kind = {
        "term": vocabulary.weigh(term_counts, POST_ID).select(
            POST_ID, feature_col, value_col
        ),
        "domain": multi_hot(posts, POST_ID, "domains", domains, "feature").select(
            POST_ID, "feature", value_col
        ),
    }
    entries = union_tagged(features_by_kind, "kind").select(
        POST_ID, "kind", "feature", "value"
    )

    fitted_features = union_tagged(
        {"term": vocabulary.terms.table.select(feature_col), "domain": domains.table},
        "kind",
    )
    feature_index = number_features(fitted_features, [col("kind") != "term", "feature"])
    vectors = with_sparse_vectors(
        posts.select(POST_ID),
        feature_index.join(entries, ["kind", "feature"]),
        [POST_ID],
        "value",
    )
    vectors = vectors.withColumn(
        "features", sparse_to_vector("features", feature_index.rows)
    )
    JobOutputs(spark, output).tables(vectors=vectors, feature_names=feature_index.table)
    return entries


def padded_sequences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each post as a fixed-length sequence of word ids with their decoded words, and write the word index."""
    posts = _load_tokenized_posts(spark, source)
    word_index = WordIndex.fit(posts.filter("is_training"), MAX_TERMS)
    JobOutputs(spark, output).table("word_index", word_index.words.table)
    return word_index.decode(
        word_index.encode(posts.select(POST_ID, "tokens"), POST_ID), POST_ID
    )


def naive_bayes_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the naive Bayes probability that each test post is sexist, with flags for both ``FLAG_THRESHOLDS``."""
    classifier, test_posts = _fit_naive_bayes(spark, source)
    return (
        classifier.score(test_posts, POST_ID)
        .select(POST_ID, "probability")
        .withColumns(_build_threshold_flags())
    )


def token_attributions(spark: SparkSession, source: str) -> DataFrame:
    """Return each token's contribution to the naive Bayes log odds that a test post is sexist."""
    classifier, test_posts = _fit_naive_bayes(spark, source)
    return classifier.explain(test_posts, POST_ID)


def classifier_cross_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: str | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """Return out-of-fold scores for five classifiers on the same ten folds, and report metrics and confusion counts.

    If ``files`` is set, posts are read from ``train.csv``, ``dev.csv`` and ``test.csv`` in that directory.
    """
    raw_posts = (
        _read_post_files(spark, files) if files else read_table(spark, source, "posts")
    )
    posts = _build_training_folds(
        raw_posts, read_table(spark, source, "lexicon"), with_domains=True
    )
    example_batches = tfidf_examples(
        posts, POST_ID, "label", FOLDS, MAX_TERMS, tags="domains"
    )
    scores = union_all(
        _cross_validate_classifiers(examples, max_depth) for examples in example_batches
    )
    scored = materialize(
        scores.select(
            "model",
            POST_ID,
            col("split").alias("fold"),
            col("actual").cast("int").alias("label"),
            "score",
            (col("score") > when(col("model") == "svm", 0).otherwise(0.5))
            .cast("int")
            .alias("prediction"),
        )
    )
    fold_metrics = materialize(
        binary_metrics(scored, "label", "prediction", ["model", "fold"])
    )
    JobOutputs(spark, output).reports(
        fold_metrics=fold_metrics,
        mean_metrics=summarize_runs(fold_metrics, ["model"], BINARY_METRICS),
        mean_confusion=average_metrics(fold_metrics, ["model"], CONFUSION_COUNTS),
    )
    return scored


def oversampled_naive_bayes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cross-validate naive Bayes with synthetic minority oversampling, which trades precision for recall.

    Each fold's vocabulary and synthetic samples use only the other folds. Reports mean metrics at both thresholds.
    """
    posts = _build_training_folds(
        read_table(spark, source, "posts"), read_table(spark, source, "lexicon")
    )
    split_sizes = training_sizes(posts, FOLDS)
    vocabularies = Vocabulary.fit_per_split(
        count_terms(posts, [POST_ID, "test_in"]), split_sizes, MAX_TERMS
    )
    term_index = number_features(
        vocabularies.terms.table.select("term").distinct(), ["term"]
    )
    # Repartition by post id before replicating terms for each split, so TF-IDF weighting needs no shuffle.
    partitioned_posts = posts.repartition(
        max(get_parallelism(spark), sum(split_sizes) // VECTORS_PER_TASK), POST_ID
    )
    term_counts = term_index.join(
        count_terms(partitioned_posts, [POST_ID, "fold"]), ["term"]
    )
    training_split_col = explode(
        array_remove(lit(list(range(FOLDS))), col("fold"))
    ).alias("split")

    training_posts = posts.select(POST_ID, "fold", "label", training_split_col)
    training_weights = vocabularies.weigh(
        term_counts.select("*", training_split_col), POST_ID
    )
    original = materialize_and_clean_shuffles(
        with_sparse_vectors(training_posts, training_weights, [POST_ID, "split"])
    )
    synthetic = oversample_minority(original, POST_ID, "features", "label", by="split")
    columns = (
        "split",
        col("label").cast("boolean"),
        inline("features").alias("position", "weight"),
    )
    balanced = original.select(*columns).union(synthetic.select(*columns))
    log_odds = Lookup.of(term_log_odds(balanced, "label", "position", ["split"]))
    held_out_weights = vocabularies.weigh(
        term_counts.withColumn("split", col("fold")), POST_ID
    )
    held_out_terms = log_odds.join(held_out_weights, ["split", "position"])
    scored = materialize(
        with_posterior(
            posts.select(POST_ID, "fold", "label"), held_out_terms, [POST_ID]
        ).withColumns(_build_threshold_flags())
    )

    fold_metrics = rule_metrics(scored, "label", _build_threshold_flags(), ["fold"])
    JobOutputs(spark, output).reports(
        mean_metrics=average_metrics(
            fold_metrics, ["rule"], CONFUSION_COUNTS + BINARY_METRICS
        )
    )
    return scored


def sequence_networks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    epochs: int | None = None,
) -> DataFrame:
    """Return out-of-fold probabilities from a CNN and an RNN trained on word ids, flagging posts above 0.8.

    Each fold's word index is fitted only on the other folds. ``epochs`` overrides ``NETWORK_EPOCHS``. Reports each
    network's metrics and mean training history across the ten folds.
    """
    posts = _build_training_folds(
        read_table(spark, source, "posts"), read_table(spark, source, "lexicon")
    )
    word_indexes = map_concurrently(
        spark,
        lambda fold: WordIndex.fit(posts.filter(f"fold != {fold}"), MAX_TERMS),
        range(FOLDS),
    )
    shared_index, fold_id_maps = WordIndex.covering(word_indexes)
    sequences = materialize(
        shared_index.encode(posts.select(POST_ID, "fold", "label", "tokens"), POST_ID)
    )
    training_data = pack_rows(sequences, POST_ID, "ids", "label", col("fold"))
    networks = {"convolutional": Convolutional, "recurrent": Recurrent}

    def cross_validate(name: str) -> tuple[DataFrame, DataFrame]:
        architectures = (
            networks[name](MAX_TERMS, read_as=id_map) for id_map in fold_id_maps
        )
        initial_models = [
            Model.new(architecture, NETWORK_STEPS, held_out=fold, seed=fold)
            for fold, architecture in enumerate(architectures)
        ]
        models = train(training_data, initial_models, epochs or NETWORK_EPOCHS[name])
        history_rows = [
            (model.held_out, *epoch) for model in models for epoch in model.history
        ]
        history = average_history(
            create_local_df(spark, history_rows, f"fold INT, {HISTORY_COLUMNS}"),
            "fold",
            Epoch._fields[1:],
        )
        return (
            with_held_out_predictions(sequences, "ids", "fold", models, "outputs"),
            history,
        )

    with training_data.pinned():
        results = zip(*map_concurrently(spark, cross_validate, networks))
    predictions, histories = (
        union_tagged(dict(zip(networks, dfs)), "model") for dfs in results
    )
    probability = col("outputs")[0]
    prediction_cols = probability.alias("probability"), (
        probability > NETWORK_THRESHOLD
    ).alias("flagged")
    scored = materialize(
        predictions.select("model", POST_ID, "fold", "label", *prediction_cols)
    )

    fold_metrics = binary_metrics(scored, "label", "flagged", ["model", "fold"])
    mean_metrics = summarize_runs(
        fold_metrics, ["model"], CONFUSION_COUNTS + BINARY_METRICS
    )
    JobOutputs(spark, output).reports(mean_metrics=mean_metrics, mean_history=histories)
    return scored


def network_attributions(
    spark: SparkSession,
    source: str,
    epochs: int = NETWORK_EPOCHS["convolutional"],
    walks: int = 4,
) -> DataFrame:
    """Return each cleaned token's contribution to a CNN's probability that an untruncated test post is sexist.

    Attributions are Shapley values with an empty post as the baseline, estimated from ``walks`` random token
    permutations. For each post they sum to ``probability`` minus ``baseline``.
    """
    posts = _load_tokenized_posts(spark, source)
    training_posts = posts.filter("is_training")
    word_index = WordIndex.fit(training_posts, MAX_TERMS)
    training_data = pack_rows(
        materialize(word_index.encode(training_posts, POST_ID)), POST_ID, "ids", "label"
    )
    (model,) = train(
        training_data, [Model.new(Convolutional(MAX_TERMS), NETWORK_STEPS)], epochs
    )

    def predict(sequences: DataFrame) -> DataFrame:
        return with_predictions(sequences, "ids", model, "outputs").withColumn(
            "prediction", col("outputs")[0]
        )

    test_posts = posts.filter("split = 'test'").select(
        POST_ID, "tokens", col("tokens").alias("words")
    )
    test_posts = materialize(
        word_index.words.translate(test_posts, POST_ID, "tokens", "ids", UNKNOWN_ID)
    )
    words = predict(test_posts).select(
        POST_ID, "prediction", posexplode("words").alias("position", "word")
    )
    attributions = words.join(
        explain_sequences(test_posts, POST_ID, predict, walks), [POST_ID, "position"]
    )
    baseline = lit(model.predict(np.zeros((1, 1), int)).item()).alias("baseline")
    return attributions.select(
        POST_ID,
        "position",
        "word",
        "attribution",
        col("prediction").alias("probability"),
        baseline,
    )


def pretrained_scoring(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Classify each test post with a pretrained transformer and report per-class metrics.

    Model files are loaded from the ``model`` directory if given, otherwise from the ``text_model_files`` table.
    """
    posts = _deduplicate_posts(
        read_table(spark, source, "posts").filter("split = 'test'")
    )
    predictions = classify_text(
        posts,
        POST_ID,
        "text",
        model or write_model_files(read_table(spark, source, "text_model_files")),
    )
    scored = materialize(
        posts.select(POST_ID, col(LABEL).alias("label")).join(predictions, POST_ID)
    )
    report = classification_report(
        scored.filter(col("label").isin(CLASSES)), "label", "predicted"
    )
    JobOutputs(spark, output).reports(class_metrics=report)
    return scored


def _read_post_files(spark: SparkSession, folder: str) -> DataFrame:
    def read_split(split: str) -> DataFrame:
        return read_named_columns(
            spark, f"{folder}/{split}.csv", SCHEMAS["posts"], POST_ID, multiline=True
        ).drop("split")

    return union_tagged(
        {split: read_split(split) for split in (*TRAINING_SPLITS, "test")}, "split"
    )


def _deduplicate_posts(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates([POST_ID])


def _is_training() -> Column:
    return col("split").isin(TRAINING_SPLITS) & col(LABEL).isin(CLASSES)


def _build_threshold_flags() -> dict[str, Column]:
    return {
        name: col("probability") > threshold
        for name, threshold in FLAG_THRESHOLDS.items()
    }


def _clean_posts(
    rows: DataFrame,
    lexicon: DataFrame,
    with_domains: bool = False,
    steps: text.CleaningOptions = text.CleaningOptions(),
) -> DataFrame:
    """Return one row per post with its ``tokens``, a 0/1 ``label`` and an ``is_training`` flag."""
    derived_cols = encode_labels(LABEL, CLASSES).alias("label"), _is_training().alias(
        "is_training"
    )
    posts = _deduplicate_posts(rows.select(POST_ID, "split", *derived_cols, "text"))
    cleaned = text.TextCleaner(lexicon, steps).tokenize(posts, POST_ID, "text")
    if with_domains:
        return text.with_domains(
            cleaned, text.extract_domains(posts, POST_ID, "text", lexicon), POST_ID
        )
    return cleaned


def _load_tokenized_posts(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        _clean_posts(
            read_table(spark, source, "posts"), read_table(spark, source, "lexicon")
        )
    )


def _build_training_folds(
    rows: DataFrame, lexicon: DataFrame, with_domains: bool = False
) -> DataFrame:
    """Clean the training posts and assign them to stratified folds."""
    training_posts = materialize(
        _clean_posts(rows.filter(_is_training()), lexicon, with_domains).drop(
            "split", "is_training"
        )
    )
    return held_out_by_fold(assign_folds(training_posts, POST_ID, FOLDS, ["label"]))


def _fit_naive_bayes(
    spark: SparkSession, source: str
) -> tuple[BayesClassifier, DataFrame]:
    posts = _load_tokenized_posts(spark, source)
    return BayesClassifier.fit(
        posts.filter("is_training"), POST_ID, "label", MAX_TERMS
    ), posts.filter("split = 'test'")


def _cross_validate_classifiers(
    with_domains: ExampleDataset, max_depth: int | None
) -> DataFrame:
    text_examples = with_domains.without_flags()

    def to_probability(log_odds: DataFrame) -> DataFrame:
        return log_odds.withColumn("score", activate("score", "sigmoid"))

    scorers = {
        "logistic_text": lambda: to_probability(fit_margins(text_examples).scores()),
        "logistic_domains": lambda: to_probability(fit_margins(with_domains).scores()),
        "naive_bayes": lambda: to_probability(fit_naive_bayes(text_examples).scores()),
        "svm": lambda: fit_margins(text_examples, HINGE).scores(),
        "forest": lambda: forest_scores(
            text_examples, replace(TEXT_FOREST, max_depth=max_depth)
        ),
    }
    return union_tagged(
        dict(
            zip(
                scorers,
                run_concurrently(text_examples.rows.sparkSession, *scorers.values()),
            )
        ),
        "model",
    )
