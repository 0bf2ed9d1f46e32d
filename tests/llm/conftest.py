import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tiercast.llm.joins import BROADCAST_ROWS_SETTING
from tiercast.llm.tokens import DEFAULT_FILE, END_ID, Vocabulary
from tiercast.session import materialize_as_parquet


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and ids, conflicting extra columns."""
    return corpus.with_conflicting_columns(
        materialize_as_parquet(
            spark.createDataFrame(corpus.EDGE_CASE_ROWS, corpus.DOCUMENTS_SCHEMA)
        )
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Directory of corpus tables containing the edge-case texts with unique ids."""
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (corpus.UNIQUE_ROWS, corpus.DOCUMENTS_SCHEMA),
        "benchmark": (corpus.BENCHMARK_ITEMS, corpus.BENCHMARK_SCHEMA),
        "pages": (
            [(1, "https://example.com/en/0", "<html lang=en>"), (2, None, None)],
            corpus.PAGES_SCHEMA,
        ),
        "labels": (
            [(0, 1, 0), (0, None, None), (None, 0, 1)],
            "doc_id bigint, quality int, toxic int",
        ),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def token_ids():
    """Reference encoder that calls the tokenizer directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def nothing_is_small(spark):
    """Force every join to use the code path for tables that are too large to broadcast."""
    spark.conf.set(BROADCAST_ROWS_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)
