import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """score predicted lang_pred entropy ids decoded n_tokens n_bytes over_limit fit_bytes
    fingerprint component_id id row root words at size key content license template piece start
    length offset sequence_id label draw place terms""".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with a duplicate row, duplicate id, null id and conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "word"),
        (5, "Another text, same id"),
        (None, "No id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})
