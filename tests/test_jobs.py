import os
import tempfile

from pyspark.sql import functions as F

from matframe.plans import crystal, jobs
from matframe.sources.csv import read_csv
from matframe.sources.sinks import write_table
from matframe.sources.tables import MOLECULES


def test_crystal_jobs_write_their_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="jobs-test-")
    built = jobs.run_build_materials(spark, sf001, out)
    assert built["rows_read"] == built["missing_targets"] + built["repeated_ids_removed"] + built["rows_kept"]
    raw = spark.read.parquet(os.path.join(out, "materials_raw"))
    ids = [r.material_id for r in raw.select("material_id").collect()]
    assert ids == sorted(ids)
    stages = jobs.run_clean_materials(spark, sf001, out)
    assert stages["read"] - stages["exact_duplicates"] - stages["duplicate_ids"] - stages["missing_targets"] \
        - stages["physical_filter"] == stages["kept"]
    assert spark.read.parquet(os.path.join(out, "materials_clean")).count() == stages["kept"]
    screen = jobs.run_screen_candidates(spark, sf001, out)
    assert screen["formula_mismatches"] >= 0
    short = spark.read.parquet(os.path.join(out, "shortlist")).collect()
    assert sorted(short) == sorted(crystal.screen_candidates(spark, sf001).collect())
    for name in ("ml", "ml_reduced", "ml_advanced"):
        assert os.path.isdir(os.path.join(out, name))


def test_structure_jobs_write_documents_and_rejects(spark, sf001):
    out = tempfile.mkdtemp(prefix="jobs-test-")
    rep = jobs.run_repair_structure_records(spark, sf001, out)
    docs = [d for d in os.listdir(os.path.join(out, "structure_documents")) if d.startswith("material_id=")]
    assert len(docs) == rep["documents"]
    exp = jobs.run_export_structures(spark, sf001, out)
    assert spark.read.text(os.path.join(out, "structures_jsonl")).count() == exp["exported"]
    feats = jobs.run_structure_features(spark, sf001, out)
    assert feats["lines_read"] >= feats["rejected"] + feats["kept"]


def test_clean_molecules_writes_only_when_all_valid(spark, sf001):
    out = tempfile.mkdtemp(prefix="jobs-test-")
    report = jobs.run_clean_molecules(spark, sf001, out)
    assert os.path.isdir(os.path.join(out, "molecules_clean")) == (report["invalid"] == 0)


def test_csv_round_trip_keeps_nan_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up rows for the test: a formula spelled 'NaN' and a quoted comma in a name.
    rows = [(1, "NaN", "N#N", 1.0, None, 0.5, 300.0, "Salt, table"), (2, "C2H6O", "CCO", None, -1.0, 0.9, 160.0, "x")]
    df = spark.createDataFrame(rows, "mol_id bigint, formula string, smiles string, band_gap_ev double, "
                                     "formation_energy double, stability_score double, melting_point_k double, "
                                     "name string").select(*MOLECULES.fieldNames())
    write_table(df, os.path.join(folder, "m"), fmt="csv")
    with open(os.path.join(folder, "bad.csv"), "w") as fh:
        fh.write("mol_id,smiles,formula,band_gap_ev,formation_energy,stability_score,melting_point_k,name\n")
        fh.write("notanumber,C,CH4,1,2,3,4,y\n")
    good, rejects = read_csv(spark, os.path.join(folder, "m"), MOLECULES)
    assert sorted(good.collect()) == sorted(df.collect())
    assert good.where(F.col("formula") == "NaN").count() == 1
    _, bad = read_csv(spark, os.path.join(folder, "bad.csv"), MOLECULES)
    assert bad.count() == 1
