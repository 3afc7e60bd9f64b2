import pytest

from clickloom.sources.literals import create_literal_df
from tests.llm.corpus import CLASHING_COLUMNS, DOCUMENT_COLUMNS


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use multiple partitions to distribute the work, but only a few since test data is tiny."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")(
            {
                "spark.sql.shuffle.partitions": "3",
                "spark.sql.leafNodeDefaultParallelism": "2",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            }
        )


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory that adds columns colliding with operators' internal names."""

    def create_df(rows, ddl):
        df = create_literal_df(spark, rows, ddl)
        extra_cols = [
            f"'extra' as `{name}`"
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ]
        return df.selectExpr("*", *extra_cols)

    return create_df


@pytest.fixture
def documents(frame):
    """Return a DataFrame factory for ``(doc_id, text[, lang[, source]])`` rows."""
    return lambda rows: frame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_COLUMNS
    )
