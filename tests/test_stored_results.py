"""Results of jobs can be stored as they are, whatever their column names."""

from tidemark.plans import mapping_jobs


def test_translated_countries_can_be_stored(spark, tmp_path):
    spark.createDataFrame([("ie",), ("XX",), (None,), ("ie",)], "country string").write.parquet(f"{tmp_path}/ap_suppliers.parquet")
    spark.createDataFrame([("country", "ie", "IRL")], "name string, source_value string, target_value string").write.parquet(
        f"{tmp_path}/xref_values.parquet")
    result = mapping_jobs.map_xref(spark, str(tmp_path))
    result.write.parquet(f"{tmp_path}/out")
    stored = result.sparkSession.read.parquet(f"{tmp_path}/out")
    assert stored.columns == ["country", "Country"]
    assert {tuple(r) for r in stored.collect()} == {("ie", "IRL"), ("XX", "??"), (None, "??")}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
