"""Compare queries with their SQL equivalents on sample, edge-case and empty corpora."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barolake.equivalent_sql import load_statement
from barolake.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.writing import TextGenerator

SQL_QUERY_NAMES = [
    "nearest_embeddings",
    "near_duplicates",
    "without_boilerplate",
    "benchmark_leaks",
]
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def make_edge_case_tables():
    """Build rows with edit chains, boilerplate, leaks, and null, duplicate and negative IDs."""
    generator = TextGenerator()
    choice = generator.random.choice
    items = [generator.text(num_words) for num_words in (3, 5, 9, 25, 40)]
    texts = [
        None,
        "",
        " \t\v\f\r\n",
        "One",
        "one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        *items,
    ] * 2
    for _ in range(40):
        text = f"{generator.text(60)} {choice(items)}"
        for _ in range(6):
            texts.append(
                text
                + choice(["", "\n", "\nAll rights\r", "\n\n\vAll rights\nAll rights"])
            )
            text = generator.edited(text, choice([0, 2, 4, 6]))
    docs = [
        (choice([*[index - 9] * 12, None, 7]), text, choice(["big", "big", "", None]))
        for index, text in enumerate(texts)
    ]
    components = [*[0.0, -0.3, 0.5, 1e-4, 20.0] * 8, None, math.nan, math.inf]
    vectors = [
        None,
        [],
        *([choice(components) for _ in range(choice([2, 3, 3]))] for _ in range(150)),
    ]
    embeddings = [
        (choice([*[25 * n - 100] * 12, None, 0]), v) for n, v in enumerate(vectors)
    ]
    return {
        "documents": docs + docs[::25],
        "benchmark": [
            *enumerate(items),
            (3, items[3]),
            (None, items[2]),
            (8, None),
            (9, ""),
        ],
        "embeddings": embeddings + embeddings[::8],
    }


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def corpus(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_lake")
    data_dir = tmp_path_factory.mktemp(request.param)
    for name, rows in make_edge_case_tables().items():
        records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(
            records if request.param == "odd" else [], SCHEMAS[name]
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_equivalent_sql(spark, corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, corpus), corpus, load_statement(name)
    )
