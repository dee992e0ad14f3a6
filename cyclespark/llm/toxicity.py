"""Score toxicity using weak supervision.

1. Labeling functions (lexicons and patterns) vote on every document. If some documents are
   labelled, additional lexicons are mined from them to cover the languages in the corpus.
2. A generative label model estimates the accuracies and correlations of the labeling functions
   from the votes on the whole corpus, and assigns each document a posterior label.
3. A linear classifier is trained on those posteriors. It also uses the words associated with them
   as features, so it generalises to texts on which no labeling function fires.

The corpus is never shuffled, and a score depends only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    explode_outer,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from cyclespark.llm.arrays import (
    ALPHANUMERIC_TRANSLATION,
    chunk_texts,
    split_words,
    to_lists,
)
from cyclespark.llm.batches import limit_text_batch_size
from cyclespark.llm.label_model import UNKNOWN_LABEL, LabelModel, fit_label_model
from cyclespark.llm.linear import SparseMatrix, fit_logistic, margins, sigmoid
from cyclespark.llm.sampling import sample_by_hash
from cyclespark.llm.signatures import SIGNATURE_SCHEMA, MinHash
from cyclespark.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    Lexicon,
    LabelingFunctionSet,
    Pattern,
    count_forms,
    word_forms,
)
from cyclespark.sources.folders import materialize

NUM_MINED_LEXICONS = 8
MAX_WORDS = 2048
# A word is selected if its lift (rate in toxic texts over rate in clean texts) reaches the
# threshold and a G-test finds the association significant at p < 0.001.
LEXICON_LIFT, FEATURE_LIFT = 10.0, 3.0
MIN_G_STATISTIC = 10.83
# The classifier's prior trusts the supplied labeling functions and otherwise assumes clean text.
PRIOR_VOTER_WEIGHT, PRIOR_INTERCEPT = 4.0, -3.0
L2_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model and the classifier weights."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null text is treated as empty."""
        featurizer, weights = self.panel, self.weights

        def scores(texts: pa.Array) -> pa.Array:
            log_odds = [
                margins(featurizer.features(chunk), weights)
                for chunk in chunk_texts(texts)
            ]
            return pa.array(sigmoid(np.concatenate(log_odds)))

        return arrow_udf(scores, "double")(make_valid_utf8(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Sequence[Lexicon] = LEXICONS,
    patterns: Sequence[Pattern] = PATTERNS,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Fit a model to ``documents`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic``).

    The label model uses the votes and labels of all documents. Lexicons are mined from at most
    ``max_examples`` labelled documents. The classifier is fitted on a stratified sample of at most
    as many distinct texts, half of them flagged by a labeling function or a label, reweighted to
    match the corpus proportions.

    Null labels and labels without a matching document are ignored. If a document has conflicting
    labels, the toxic one takes precedence. Null text is treated as empty and other columns are
    ignored. If there are no documents, the model relies only on the supplied labeling functions.
    """
    limit_text_batch_size(documents.sparkSession)
    texts_df = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    labels = (
        texts_df.select("doc_id", lit(0).alias("toxic")).limit(0)
        if labels is None
        else labels
    )
    known_labels_df = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("known"))
    )
    labeling_functions = LabelingFunctionSet(
        [*lexicons, *_mine_lexicons(texts_df, known_labels_df, max_examples)], patterns
    )

    vote_udf = arrow_udf(
        lambda texts: pa.array(
            np.concatenate([labeling_functions.votes(c) for c in chunk_texts(texts)])
        ),
        "long",
    )
    votes_df = materialize(
        texts_df.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            vote_udf("text").alias("votes"),
        )
        .join(known_labels_df, "doc_id", "left")
        .select(
            "text_hash", "votes", coalesce("known", lit(UNKNOWN_LABEL)).alias("known")
        ),
        "votes",
    )
    vote_counts = (
        votes_df.groupBy("votes", "known")
        .count()
        .toArrow()
        .sort_by("known")
        .sort_by("votes")
    )
    votes, known_labels, counts = (column.to_numpy() for column in vote_counts.columns)
    label_model = fit_label_model(
        labeling_functions.unpack(votes), known_labels, counts
    )

    posterior_udf = arrow_udf(
        lambda v, k: pa.array(
            label_model.posterior(labeling_functions.unpack(v.to_numpy()), k.to_numpy())
        ),
        "double",
    )
    sample_df = _stratified_sample(votes_df, max_examples).withColumn(
        "target", posterior_udf("votes", "known")
    )
    examples_df = materialize(
        texts_df.join(broadcast(sample_df), xxhash64("text") == col("text_hash"))
        .select("text_hash", "text", "target", "weight")
        .dropDuplicates(["text_hash"]),
        "toxicity-examples",
    )
    feature_words = [row.word for row in _select_toxic_words(examples_df, FEATURE_LIFT)]
    featurizer = LabelingFunctionSet(
        labeling_functions.lexicons, patterns, feature_words
    )
    is_supplied = np.isin(featurizer.names, [lf.name for lf in (*lexicons, *patterns)])
    prior = np.concatenate(
        [
            PRIOR_VOTER_WEIGHT * is_supplied,
            np.zeros(len(featurizer.words)),
            [PRIOR_INTERCEPT],
        ]
    )
    return ToxicityModel(
        featurizer, label_model, _fit_classifier(examples_df, featurizer, prior)
    )


def _mine_lexicons(
    texts_df: DataFrame, known_labels_df: DataFrame, max_examples: int
) -> list[Lexicon]:
    """Find words associated with labelled toxic texts and assign them round-robin to lexicons.

    Each lexicon's threshold is the rate at which a Poisson count is equally likely under the toxic
    and clean classes.
    """
    sample_df = sample_by_hash(
        known_labels_df, xxhash64("doc_id"), max_examples, known_labels_df.count()
    )
    examples_df = texts_df.join(broadcast(sample_df), "doc_id").withColumnRenamed(
        "known", "target"
    )
    word_stats = _select_toxic_words(_deduplicate_examples(examples_df), LEXICON_LIFT)
    mined_lexicons = []
    for index in range(min(NUM_MINED_LEXICONS, len(word_stats))):
        subset = word_stats[index::NUM_MINED_LEXICONS]
        toxic_rate, clean_rate = (
            sum(row[column] for row in subset)
            for column in ("toxic_rate", "clean_rate")
        )
        min_rate = (toxic_rate - clean_rate) / math.log(toxic_rate / clean_rate)
        mined_lexicons.append(
            Lexicon(f"mined_{index}", tuple(row.word for row in subset), min_rate)
        )
    return mined_lexicons


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Remove near-duplicates of earlier texts with the same ``target`` from a bounded sample.

    Otherwise, many copies of one toxic text would make all of its rare words look as toxic as the
    abusive ones.
    """
    minhash = MinHash(shingle_words=3, coordinates=16)
    signature = arrow_udf(lambda texts: minhash.sign(texts), SIGNATURE_SCHEMA)("text")[
        "values"
    ]
    first_doc_id = F.min("doc_id").over(Window.partitionBy("target", "value"))
    duplicates_df = (
        examples_df.select("doc_id", "target", explode_outer(signature).alias("value"))
        .withColumn("is_repeated", col("doc_id") > first_doc_id)
        .groupBy("doc_id")
        .agg(avg(col("is_repeated").cast("int")).alias("share"))
        .filter("share >= 0.5")
    )
    return examples_df.join(broadcast(duplicates_df), "doc_id", "anti")


def _select_toxic_words(examples_df: DataFrame, min_lift: float) -> list[Row]:
    """Return the words most significantly associated with a high ``target``, with mean rates per class."""
    sum_columns = ["toxic", "clean", "toxic_rate", "clean_rate"]
    word_counts_df = materialize(
        examples_df.select("text", col("target").cast("double"))
        .mapInArrow(
            _count_words,
            "word string, " + ", ".join(f"{name} double" for name in sum_columns),
        )
        .groupBy("word")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .filter("toxic >= 0.5"),
        "word-classes",
    )
    totals = word_counts_df.filter(col("word") == "").first()
    if totals is None or min(totals.toxic, totals.clean) < 1:
        return []

    def entropy(a: Column, b: Column) -> Column:
        a = greatest(a, lit(1e-9))
        b = greatest(b, lit(1e-9))
        return (a + b) * log(a + b) - a * log(a) - b * log(b)

    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        entropy(lit(totals.toxic), lit(totals.clean))
        - entropy(toxic, clean)
        - entropy(totals.toxic - toxic, totals.clean - clean)
    )
    toxic_rate = col("toxic_rate") / totals.toxic
    # Additive smoothing, equivalent to one clean text using the word once per thousand words.
    clean_rate = (col("clean_rate") + 0.001) / totals.clean
    return (
        word_counts_df.withColumns({"toxic_rate": toxic_rate, "clean_rate": clean_rate})
        .filter(
            (g_statistic >= MIN_G_STATISTIC)
            & (col("toxic_rate") >= min_lift * col("clean_rate"))
        )
        .orderBy(F.round(g_statistic, 6).desc(), "word")
        .limit(MAX_WORDS)
        .collect()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies and summed rates per word and class. The "" row holds class totals."""
    for batch in batches:
        targets = batch["target"].to_numpy()
        for chunk in chunk_texts(batch["text"]):
            chunk_targets, targets = np.split(targets, [len(chunk)])
            tokenized = split_words(chunk, ALPHANUMERIC_TRANSLATION)
            forms = word_forms(tokenized.vocabulary).dictionary_encode()
            rows, form_ids, counts = count_forms(tokenized, forms.indices)
            columns = {"word": pa.concat_arrays([forms.dictionary, pa.array([""])])}
            for suffix, values in (("", 1), ("_rate", counts / tokenized.counts[rows])):
                for class_name, class_weights in (
                    ("toxic", chunk_targets),
                    ("clean", 1 - chunk_targets),
                ):
                    word_totals = np.bincount(
                        form_ids, class_weights[rows] * values, len(forms.dictionary)
                    )
                    columns[class_name + suffix] = np.append(
                        word_totals, class_weights.sum()
                    )
            yield pa.record_batch(columns)


def _stratified_sample(votes_df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts, half of them flagged, and add a sampling ``weight``."""
    distinct_df = votes_df.groupBy("text_hash", "votes").agg(
        F.max("known").alias("known")
    )
    is_flagged = (col("votes") != 0) | (col("known") == 1)
    stratum_counts = dict(distinct_df.groupBy(is_flagged).count().collect())
    per_stratum = max(1, size // 2)

    def sample_stratum(stratum: bool) -> DataFrame:
        total = stratum_counts.get(stratum, 0)
        sample_df = sample_by_hash(
            distinct_df.filter(is_flagged == stratum),
            col("text_hash"),
            per_stratum,
            total,
        )
        return sample_df.withColumn("weight", lit(max(1.0, total / per_stratum)))

    return sample_stratum(True).union(sample_stratum(False))


def _fit_classifier(
    examples_df: DataFrame, featurizer: LabelingFunctionSet, prior: np.ndarray
) -> np.ndarray:
    def extract_features(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in chunk_texts(texts):
            matrix = featurizer.features(chunk)
            order = np.argsort(matrix.rows, kind="stable")
            lengths = np.bincount(matrix.rows, minlength=len(chunk))
            list_arrays = [
                to_lists(array[order], lengths)
                for array in (matrix.columns, matrix.values)
            ]
            parts.append(pa.StructArray.from_arrays(list_arrays, ["columns", "values"]))
        return pa.concat_arrays(parts)

    sparse_features = arrow_udf(
        extract_features, "columns array<long>, values array<double>"
    )("text")
    sample = (
        examples_df.withColumn("cells", sparse_features)
        .select("text_hash", "target", "weight", "cells.*")
        .toArrow()
        .sort_by("text_hash")
    )
    features = SparseMatrix(
        np.repeat(
            np.arange(len(sample)), pc.list_value_length(sample["columns"]).to_numpy()
        ),
        pc.list_flatten(sample["columns"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
        (len(sample), featurizer.n_features),
    )
    targets = sample["target"].to_numpy()
    weights = sample["weight"].to_numpy()
    return fit_logistic(features, targets, weights, L2_PENALTY, prior)
