"""Atom-neighbourhood fingerprints: invariance under renumbering, one
identifier per atom and radius, and the handling of odd bond rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from tabforge.plans.common import load
from tabforge.plans.polymers import molecule_neighborhood_fingerprint

ATOMS = "mol_id long, atom_idx int, element string, aromatic boolean, charge int"
BONDS = "mol_id long, src_atom int, dst_atom int, bond_order double"


def _bits(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_atom_sets_one_bit_per_radius(spark, small_dir):
    fp = molecule_neighborhood_fingerprint(spark, small_dir).groupBy("mol_id").agg(F.sum("count").alias("n"))
    atoms = load(spark, small_dir, "mol_atoms", ["mol_id", "atom_idx"]).distinct().groupBy("mol_id").count()
    joined = atoms.join(fp, "mol_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("count").isNull()).count() == 0
    assert joined.where(F.col("n") != 3 * F.col("count")).count() == 0
