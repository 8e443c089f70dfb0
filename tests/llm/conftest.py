import pytest

from ledgercast.session import derive_session


@pytest.fixture(scope="session")
def rigid_spark(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so operators must handle key skew themselves."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    return derive_session(spark, settings)
