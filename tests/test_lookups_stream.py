from datetime import datetime

from matframe.functions.elements import ElementLookup
from matframe.plans import molecules as mplans
from matframe.plans import streams
from matframe.sources.tables import EXAMPLES, LOOKUPS, read_table
from matframe.streaming import jobs


def test_blank_queries_find_nothing(spark, sf001, tmp_path):
    asked = [(i, datetime(2024, 1, 1), kind, query) for i, (kind, query) in enumerate(
        [("smiles", "  "), ("formula", " \t "), ("formula", ""), ("smiles", " CC "), ("example", " ")])]
    spark.createDataFrame(asked, LOOKUPS).write.parquet(str(tmp_path / "lookups"))
    clean = mplans.clean_molecules(spark, sf001).limit(5).selectExpr("* except(formula)", "cast(null as string) formula")
    elements = ElementLookup.from_table(read_table(spark, sf001, "elements"))
    named = spark.createDataFrame([(1, "CCO", " ", None)], EXAMPLES)
    jobs.answer_lookups(spark, str(tmp_path / "lookups"), named, clean, elements,
                        str(tmp_path / "answers"), str(tmp_path / "checkpoint"))
    found = {r.request_id: (r.resolved_smiles, r.matches, r.valid) for r in
             jobs.current_answers(spark, str(tmp_path / "answers")).collect()}
    assert found == {0: (None, 0, None), 1: (None, 0, None), 2: (None, 0, None), 3: ("CC", 1, True), 4: ("CCO", 1, True)}


def test_answers_follow_the_rules(spark, sf01):
    answers = {r.request_id: r for r in streams.answer_lookups(spark, sf01).collect()}
    lookups = read_table(spark, sf01, "lookups").collect()
    examples = read_table(spark, sf01, "examples").collect()
    clean = mplans.clean_molecules(spark, sf01).collect()
    assert set(answers) == {r.request_id for r in lookups}
    by_key = {}
    for r in sorted(clean, key=lambda r: r.mol_id):
        by_key.setdefault((r.formula or "").replace(" ", "").upper(), []).append(r)
    by_name = {}
    for r in sorted(examples, key=lambda r: r.example_id):
        if r.name is not None:
            by_name.setdefault(r.name, []).append(r)
    for req in lookups:
        got = answers[req.request_id]
        if req.kind is None or req.query is None or req.kind != "example" and not req.query.strip():
            assert got.matches == 0 and got.resolved_smiles is None
        elif req.kind == "smiles":
            assert got.resolved_smiles == req.query.strip() and got.matches == 1 and got.resolved_name is None
        elif req.kind == "formula":
            hits = by_key.get(req.query.replace(" ", "").upper(), [])
            assert got.matches == len(hits)
            if hits:
                assert (got.resolved_smiles, got.resolved_name) == (hits[0].smiles, hits[0].name)
        elif req.kind == "example":
            hits = by_name.get(req.query, [])
            assert got.matches == len(hits)
            if hits:
                assert got.resolved_smiles == hits[0].smiles
        if got.resolved_smiles is None:
            assert got.valid is None
    known = {r.smiles: r.status for r in clean}
    for got in answers.values():
        if got.resolved_smiles in known:
            assert got.valid == (known[got.resolved_smiles] == "valid")
