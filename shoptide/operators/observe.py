"""Reading counts observed on a running job (`DataFrame.observe`)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def observed_count(observation: Observation, name: str) -> int:
    """The count `name` observed by `observation`, read after the observed action finished.

    When Spark proves an input empty it drops the plan above it, observers included, and
    the observation then holds no row; the count of that input is 0.
    """
    try:
        return int(observation.get.get(name, 0))
    except Py4JJavaError as error:
        if "AssertionError" not in error.java_exception.getClass().getName():
            raise
        return 0
