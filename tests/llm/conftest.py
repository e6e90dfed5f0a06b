import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def documents(spark):
    from corpora import odd_documents
    return spark.createDataFrame(odd_documents(), "doc_id long, text string")
