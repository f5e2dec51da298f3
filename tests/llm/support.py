"""Helpers for building small synthetic corpora and inspecting query plans."""

import random
import re

from pyspark.sql.types import StructType

from triplake.sources.parquet import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "digest",
    "size",
    "member",
    "ticket",
    "origin",
    "label",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "It's 12,345.6 o'clock, we'll've   GONE\n\n\n  away  ",
    "ÉCOLE école İstanbul ß  non breaking\u0085next\x1cline\x00nul",
    "日本語のテキスト、そして emoji 🙂🙂🙂 👩‍👩‍👧",
    "<s> </s> <unk> <|endoftext|> ▁marker",
    "!" * 300 + " " * 300 + "9" * 300,
    "ab" * 20_000,
]


def generate_prose(seed, num_words=80):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa ve on dri el".split()

    def generate_word():
        return "".join(
            rng.choices(syllables, range(10, 0, -1), k=rng.choice((1, 1, 2, 3, 4)))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(10, num_words - start)))
        for start in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_documents_df(spark, texts):
    """Create a DataFrame with one document per text, a single source and ids starting at 0."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def create_df(spark, rows, schema):
    """Create a DataFrame from `rows` with at most three partitions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_df(spark, rows, struct_type).coalesce(3)


def with_conflicting_columns(df):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, column):
    """Collect `column` into a dict keyed by `doc_id`."""
    return dict(df.select("doc_id", column).collect())


def get_physical_plan(df):
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Execute `df` and return the set of column names written by each shuffle."""
    df.collect()
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    inputs = dict(re.findall(r"\((\d+)\) Exchange\nInput (.*)", plan))
    return [
        set(re.findall(r"(\w+)#", inputs[exchange_id]))
        for exchange_id in set(exchange_ids)
    ]
