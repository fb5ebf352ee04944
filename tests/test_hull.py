"""Hull energies on small tables made up for the tests, and their laws on real ones."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.plans import crystal
from matframe.sources.tables import read_table

SCHEMA = ("material_id string, formula string, formation_energy_per_atom double, "
          "energy_above_hull double, computed_above_hull int")


@pytest.fixture(scope="module")
def elements(spark, sf001):
    return ElementLookup.from_table(read_table(spark, sf001, "elements"))


def table(spark, phases):
    return spark.createDataFrame([(f"m{i}", f, e, 0.0, 1) for i, (f, e) in enumerate(phases)], SCHEMA)


def test_laws_on_real_tables(spark, sf01):
    found = crystal.hull_energies(spark, sf01).persist()
    clean = crystal.composition_features(spark, sf01).filter("avg_atomic_mass is not null")
    assert found.count() == clean.count() == found.select("material_id").distinct().count()
    assert found.filter("computed_above_hull < 0 or computed_above_hull is null").isEmpty()
    gap = F.col("formation_energy_per_atom") - F.col("computed_above_hull")
    same = found.filter("computed_above_hull > 0").groupBy("formula").agg((F.max(gap) - F.min(gap)).alias("d"))
    assert same.filter("d > 1e-9").isEmpty()
    moved = crystal.delivery_impact(spark, sf01).collect()
    assert all(r.above_hull_after > r.above_hull_before + 1e-8 for r in moved)
