import duckdb
import pytest

from tests.support import assert_same_table
from tillstream.llm import plans, plans_sql


@pytest.mark.parametrize(
    ("plan", "table", "statement"),
    [
        (plans.best_matching_vectors, "embeddings", plans_sql.BEST_MATCHING_VECTORS),
        (plans.url_verdicts, "pages", plans_sql.URL_VERDICTS),
    ],
    ids=["vectors", "urls"],
)
def test_plan_matches_reference_sql(spark, data_dir, plan, table, statement):
    sf_dir = f"{data_dir}/sf0.1"
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'")
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(plan(spark, sf_dir).toArrow(), expected)
