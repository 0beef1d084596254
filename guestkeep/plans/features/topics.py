"""Topic modelling and sentiment scoring for support notes.

Notes are short and usually cover one topic, so the topic model is a mixture of unigrams. Sentiment is weakly
supervised: a small seed lexicon labels some notes as praise or complaints, and each word's polarity comes from its
relative frequency in the two classes. Words with a high document frequency, such as staff boilerplate, are excluded
because they carry no topic or sentiment signal.

Words are hashed into a fixed number of buckets, which bounds the model size without dropping rare words.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.literals import sql_text
from guestkeep.operators.word_mixture import WordMixture, fit_word_mixture
from guestkeep.plans.features.support import filter_logs_as_of
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import REPORT_TIME, SEED
from guestkeep.sources import files
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import CUSTOMERS, SUPPORT_LOGS

# English seed lexicon for labelling notes as praise or complaints.
PRAISE_WORDS = """
    amazing beautiful best comfortable cosy delicious delight delighted delightful deserves enjoyed excellent
    fantastic friendly good great happy helpful kind liked loved lovely perfect pleasant pleased praised quiet
    recommend spotless superb thanked thanks wonderful
""".split()
COMPLAINT_WORDS = """
    angry awful bad broken cold complained complaint damp delayed dirty disappointed draught dripped failed faulty
    froze leaking loud lukewarm missing mould noise noisy overcharged poor refund rude slow slowly smelled stained
    stuck terrible unhappy woke worst wrong
""".split()
# English negation patterns. A match of the first also signals a complaint by itself, as in "did not work".
_NEGATOR_PATTERN = r"\b(?:not|never|cannot)\b|n['’]t\b"
_NEGATION_PATTERN = rf"(?:{_NEGATOR_PATTERN}|\b(?:no|hardly|without)\b)\s+(?:(?:a|an|the|at all|be|been|really|so|too|very)\s+){{0,3}}"
_NEGATED_PREFIX = "not_"

WORD_BUCKETS = 2**18
WORDS_PER_TOPIC = 8
_MAX_DISPLAY_CHARS = 40
# Sentiment scores range from -1 to 1. A note scoring below this threshold counts as a complaint.
COMPLAINT_SENTIMENT_THRESHOLD = -0.25


@dataclass(frozen=True)
class NoteModel:
    """A fitted topic and sentiment model.

    For each hash bucket, ``names`` holds the most frequent word and ``leanings`` holds the sentiment polarity, from
    -1 (complaint) to 1 (praise).
    """

    mixture: WordMixture
    names: np.ndarray
    leanings: np.ndarray

    def topic_words(self) -> list[str]:
        """Return each topic's top words, ranked by in-topic probability times log lift over the overall probability."""
        word_probs = np.exp(self.mixture.log_chances)
        relevance = word_probs * np.log(
            word_probs / (np.exp(self.mixture.log_shares) @ word_probs)
        )
        return [
            " ".join(self.names[np.argsort(-scores, kind="stable")[:WORDS_PER_TOPIC]])
            for scores in relevance
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {**vars(self.mixture), "names": self.names, "leanings": self.leanings}
        files.write_json(
            spark, path, {name: values.tolist() for name, values in arrays.items()}
        )


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS))


def tokenize_notes(logs: DataFrame) -> DataFrame:
    """Tokenize each note's full text into distinct words and their hash buckets, excluding stop words.

    ``balance`` is the number of praise words minus complaint words, or -1 if they tie and the note has a negator.
    A negated word is a separate token and counts towards the opposite sentiment.
    """

    def filter_tokens(sql_operator: str, words: list[str]) -> Column:
        return F.expr(
            f"filter(tokens, token -> token {sql_operator} ({', '.join(map(sql_text, words))}))"
        )

    def count_matches(words: list[str], opposite_words: list[str]) -> Column:
        return F.size(
            filter_tokens(
                "IN", [*words, *(_NEGATED_PREFIX + word for word in opposite_words)]
            )
        )

    text = F.lower("log_text")
    lexicon_score = count_matches(PRAISE_WORDS, COMPLAINT_WORDS) - count_matches(
        COMPLAINT_WORDS, PRAISE_WORDS
    )
    pattern = F.lit(rf"(?:{_NEGATED_PREFIX})?[\p{{L}}\p{{M}}]{{2,}}")
    tokens = F.array_distinct(
        F.regexp_extract_all(
            F.regexp_replace(text, _NEGATION_PATTERN, f" {_NEGATED_PREFIX}"), pattern, 0
        )
    )
    tokenized = logs.withColumn("tokens", tokens).select(
        "customer_id",
        "logged_at",
        filter_tokens("NOT IN", StopWordsRemover.loadDefaultStopWords("english")).alias(
            "spellings"
        ),
        F.when((lexicon_score == 0) & text.rlike(_NEGATOR_PATTERN), -1)
        .otherwise(lexicon_score)
        .alias("balance"),
    )
    return tokenized.withColumn("words", F.transform("spellings", _bucket))


def fit_note_model(
    notes: DataFrame, topics: int, steps: int, stock_word_share: float, seed: int
) -> NoteModel:
    """Fit the topic and sentiment model on all of ``notes``, the output of :func:`tokenize_notes`."""
    conditions = {
        "notes": F.lit(True),
        "praise": F.col("balance") > 0,
        "complaints": F.col("balance") < 0,
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    totals = notes.agg(*counts).collect()[0]
    word_counts = (
        notes.select(F.explode("spellings").alias("word"), "balance")
        .groupBy("word")
        .agg(*counts)
    )
    vocabulary = word_counts.where(
        F.col("notes") <= max(stock_word_share * totals.notes, 2)
    )
    top_word = F.left(
        F.max(F.struct("notes", "word"))["word"], F.lit(_MAX_DISPLAY_CHARS)
    )
    buckets = vocabulary.groupBy(_bucket(F.col("word")).alias("number"))
    buckets = buckets.agg(top_word, F.sum("praise"), F.sum("complaints"))
    bucket_ids, names, praise, complaints = (
        column.to_numpy() for column in buckets.toArrow().sort_by("number").columns
    )

    # Shrink polarity towards zero for words seen in few labelled notes. Words seen in none are neutral.
    praise_rate = praise / (totals.praise or 1)
    complaint_rate = complaints / (totals.complaints or 1)
    confidence = (praise + complaints) / (praise + complaints + 2)
    polarities = (
        confidence
        * (praise_rate - complaint_rate)
        / np.where(confidence > 0, praise_rate + complaint_rate, 1)
    )
    return NoteModel(
        fit_word_mixture(notes, bucket_ids, topics, steps, seed), names, polarities
    )


def guest_note_features(
    customers: DataFrame, notes: DataFrame, model: NoteModel
) -> DataFrame:
    """Return one row per customer with mean topic shares and sentiment, which are null for customers without notes."""
    mixture = model.mixture
    polarities = model.leanings
    share_cols = [
        f"topic_{topic_id}_share" for topic_id in range(len(mixture.log_shares))
    ]

    @F.arrow_udf(
        ", ".join(["leaning double", *(f"{name} bigint" for name in share_cols)])
    )
    def score_notes(words: pa.Array) -> pa.Array:
        (row_idx, word_idx), size = mixture.occurrences(words), len(words)
        polarity = np.bincount(row_idx, polarities[word_idx], size) / np.sqrt(
            np.bincount(row_idx, minlength=size).clip(1)
        )
        return pa.StructArray.from_arrays(
            [polarity, *mixture.memberships(row_idx, word_idx, size).T],
            ["leaning", *share_cols],
        )

    notes = notes.withColumn("reading", score_notes("words")).select("*", "reading.*")
    per_guest = notes.withColumn(
        "tone", F.tanh(F.col("balance") + F.col("leaning"))
    ).groupBy("customer_id")
    per_guest = per_guest.agg(
        F.count("*").alias("note_count"),
        F.avg("tone").alias("mean_tone"),
        F.max(F.struct("logged_at", "tone"))["tone"].alias("latest_tone"),
        F.avg((F.col("tone") < COMPLAINT_SENTIMENT_THRESHOLD).cast("int")).alias(
            "complaint_share"
        ),
        *[
            F.try_divide(F.sum(name), F.sum(sum(map(F.col, share_cols)))).alias(name)
            for name in share_cols
        ],
    )
    main_topic = (
        F.array_position(F.array(*share_cols), F.array_max(F.array(*share_cols))) - 1
    ).cast("int")
    return (
        customers.select("customer_id")
        .join(per_guest, "customer_id", "left")
        .fillna(0, ["note_count"])
        .withColumns(
            {
                "main_topic": main_topic,
                "main_topic_words": F.get(F.lit(model.topic_words()), main_topic),
            }
        )
    )


def support_log_topics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    topics: int = 12,
    steps: int = 12,
    stock_word_share: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a topic and sentiment model on the support notes, and return per-customer features.

    Notes are neither sampled nor truncated, and the result is independent of cluster size.
    """
    outputs = Outputs(spark, model_dir)
    notes = materialize(
        tokenize_notes(filter_logs_as_of(SUPPORT_LOGS.read(spark, data_dir), as_of))
    )
    model = fit_note_model(notes, topics, steps, stock_word_share, seed)
    features = guest_note_features(CUSTOMERS.read(spark, data_dir), notes, model)
    topic_report = create_small_df(
        spark, enumerate(model.topic_words()), "topic int, words string"
    )
    return run_concurrently(
        spark,
        partial(outputs.save_parquet, "note_features", features),
        partial(outputs.save, "note_model.json", partial(model.save, spark)),
        partial(outputs.save_reports, topics=topic_report),
    )[0]
