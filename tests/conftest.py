import pytest

from tests import odd_fleet
from tests.support import SCHEMAS, local_session, write_fleet


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("odd"), odd_fleet.build_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    overridden_keys = set()

    def apply_settings(settings: dict[str, object]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_ansi_mode(configure, request):
    configure({"spark.sql.ansi.enabled": request.param})
