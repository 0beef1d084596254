"""Helpers for building small test corpora. All texts, addresses and pages are synthetic."""

from collections import Counter

from guestkeep.session import create_small_df

SYLLABLES = "ba ke li mo nu ra se ti vo wu an el in or us".split()
# Names that collide with the operators' internal columns or need quoting.
COLLIDING_COLUMNS = [
    "row",
    "id",
    "variant",
    "count",
    "line",
    "key",
    "keys",
    "counts",
    "quality",
    "chosen",
    "a.b",
    "odd `name",
]


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame of documents from (id, text) pairs."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_colliding_columns(df, *extra_columns):
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns`` to ``df``, each with its own name as its value."""
    for name in (*COLLIDING_COLUMNS, *extra_columns):
        df = df.selectExpr("*", f"'{name}' AS `{name.replace('`', '``')}`")
    return df


def assert_passed_through(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def assert_same_multiset(actual, expected):
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng, word_count=12):
    return " ".join(words(rng, word_count)).capitalize() + "."


def prose(rng, lines=4):
    return "\n".join(random_sentence(rng, rng.randint(8, 40)) for _ in range(lines))


def junk(rng, lines=4):
    add_noise = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word}$$$",
            lambda word: f"{word} |",
        ]
    )
    return "\n".join(
        " ".join(map(add_noise, words(rng, rng.randint(8, 40)))) for _ in range(lines)
    )
