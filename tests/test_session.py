from ledgercast.session import build_session, derive_session


def test_derived_session_inherits_config_from_second_builder(spark):
    # Spark accepts this application-level setting from a builder, but not from ``conf.set``.
    rebuilt = build_session(settings={"spark.task.maxFailures": "4"})
    derived = derive_session(rebuilt, {"spark.sql.shuffle.partitions": "3"})
    assert derived.conf.get("spark.task.maxFailures") == "4"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (spark, derived)
    ] == ["8", "3"]
