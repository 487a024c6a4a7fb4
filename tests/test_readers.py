"""Tests for reading declared tables from Parquet, catalog and JDBC sources."""

from datetime import datetime
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from tallyhouse import CatalogSource, JdbcSource, ParquetSource, Store
from tallyhouse.errors import SourceError
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.plans import bronze
from tallyhouse.sources import operational as oltp
from tallyhouse.streaming.runner import start_job
from tests.comparison import rows_of


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty in-memory database in the driver JVM. No port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def test_require_reports_missing_table_or_column(spark, tmp_path):
    source = ParquetSource(spark, tmp_path)
    with pytest.raises(SourceError, match="employee: table is missing"):
        source.require([oltp.EMPLOYEES])
    spark.range(1).toDF("business_entity_id").write.parquet(
        str(tmp_path / "employee.parquet")
    )
    with pytest.raises(SourceError, match="employee: missing column.* hire_date"):
        source.require([oltp.EMPLOYEES])


def test_partition_layout_does_not_affect_batch_or_streaming_reads(
    spark, awkward_dir, tmp_path
):
    table = oltp.CUSTOMER_EXTRACTS
    source = ParquetSource(spark, tmp_path / "source")
    df = ParquetSource(spark, awkward_dir).read(table)
    sharded_df = df.selectExpr("*", "customer_id & 1 AS shard")
    sharded_df.write.partitionBy("extract_ts", "shard").parquet(
        f"{source.folder}/{table.name}.parquet"
    )
    assert rows_of(source.read(table)) == rows_of(df)

    store = Store.at(spark, tmp_path / "store")
    query = start_job(
        source.stream(table),
        store,
        lambda snapshot, batch_df: snapshot.append(table, batch_df),
    )
    query.awaitTermination()
    assert rows_of(store.open().read(table)) == rows_of(df)


def test_catalog_source_selects_and_casts_columns_by_name(spark):
    df = spark.sql(
        "SELECT '2010-01-02' AS HIRE_DATE, 'extra' AS note, 7 AS business_entity_id"
    )
    df.createOrReplaceTempView("staging_employee")
    source = CatalogSource(spark, prefix="staging_")
    source.require([oltp.EMPLOYEES])
    assert source.read(oltp.EMPLOYEES).dtypes == [
        ("business_entity_id", "bigint"),
        ("hire_date", "date"),
    ]
    with pytest.raises(AnalysisException):
        oltp.EMPLOYEES.conform(df.drop("hire_date"))


def test_partitioned_jdbc_read_returns_all_rows(spark, awkward_dir, database_url):
    parquet = ParquetSource(spark, awkward_dir)
    table = oltp.CUSTOMER_EXTRACTS
    parquet.read(table).toDF(*map(str.upper, table.columns)).write.jdbc(
        database_url, table.name
    )
    jdbc = JdbcSource(spark, database_url, connections=3)

    assert rows_of(jdbc.read(table)) == rows_of(parquet.read(table))
    assert jdbc.read(table).rdd.getNumPartitions() == 3
    assert not fits_broadcast(jdbc.read(table))
    extract_ts = datetime(2013, 5, 21, 14, 30)
    extracts = [
        rows_of(bronze.extract(source, table, extract_ts)) for source in (jdbc, parquet)
    ]
    assert extracts[0] == extracts[1] != []
    with pytest.raises(SourceError, match="product: table is missing"):
        jdbc.require([oltp.PRODUCTS])


def test_outlier_id_does_not_skew_jdbc_partitions(spark, database_url):
    ids_df = spark.range(400).selectExpr(
        "if(id = 0, 1000000000, id) AS BUSINESS_ENTITY_ID"
    )
    ids_df.selectExpr("*", "current_date() AS HIRE_DATE").write.jdbc(
        database_url, "employee"
    )
    df = JdbcSource(spark, database_url, connections=4).read(oltp.EMPLOYEES)
    sizes = (
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count().collect()
    )
    assert sum(size for _, size in sizes) == 400
    assert max(size for _, size in sizes) <= 200
