import os

import pytest
from pyspark.sql import Row


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Write small tables into a folder: ``corpus(documents=[(doc_id, text), ...])``."""
    kinds = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string",
    }

    def make(**tables):
        folder = tmp_path_factory.mktemp("corpus")
        for name, kind in kinds.items():
            width = kind.count(",") + 1
            rows = [(*r, *[None] * (width - len(r))) for r in tables.get(name, [])]
            spark.createDataFrame([Row(*r) for r in rows], kind).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return make


@pytest.fixture(scope="session")
def documents_of(spark):
    """The given folder's documents as a list of (doc_id, text)."""
    return lambda folder: [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
