import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use enough partitions to expose boundary bugs without starting many Python workers."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("set_conf")("spark.sql.shuffle.partitions", "3")
