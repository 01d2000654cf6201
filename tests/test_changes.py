"""Changes between two exports, against sets of rows compared in Python."""

from collections import defaultdict

from seqtally import tables
from seqtally.operators import changes, cleaning


def test_changes_match_sets_of_rows(spark, odd, sf0001):
    for folder in (odd, sf0001):
        earlier, later = [tables.load(spark, folder, t) for t in (tables.READ_RUNS, tables.READ_RUNS_LATER)]
        states = []
        for export in (earlier, later):
            state = defaultdict(set)
            for row in cleaning.fill_text(export, tables.READ_COLUMNS).select(*tables.READ_COLUMNS).collect():
                if row.country != "country":
                    state[row.run_accession].add(tuple(row))
            states.append(state)
        old, new = states
        want = {}
        for run in old.keys() | new.keys():
            a, b = old.get(run, set()), new.get(run, set())
            if a != b:
                sets = [({r[i] for r in a}, {r[i] for r in b}) for i in range(8)]
                columns = [c for c, (x, y) in zip(tables.READ_COLUMNS, sets) if x != y] if a and b else []
                kind = "changed" if a and b else "new" if b else "withdrawn"
                want[run] = (kind, columns, *[sorted(x, key=str.encode) for x in sets[7]])
        got = {r[0]: tuple(r)[1:] for r in changes.export_changes(earlier, later).collect()}
        assert got == want
        assert changes.export_changes(later, later).isEmpty()


def test_runs_with_missing_values_and_repeated_rows(spark):
    # made-up runs: B only swaps the combinations of its values, C repeats a row, D is new, E withdrawn
    def export(*rows):
        return spark.createDataFrame([(run, None, "", None, "M", sample, None, country) for run, sample, country in rows], tables.SCHEMAS[tables.READ_RUNS])

    earlier = export(("A", "1", None), ("A", "2", "Peru"), ("B", "1", "Peru"), ("B", "2", "Chile"), ("C", "1", None), ("E", None, "Peru"), ("F", "1", "country"))
    later = export(("A", "1", ""), ("A", "3", "Peru"), ("B", "1", "Chile"), ("B", "2", "Peru"), ("C", "1", None), ("C", "1", ""), ("D", "1", None), ("D", "1", None))
    assert sorted(tuple(r) for r in changes.export_changes(earlier, later).collect()) == [
        ("A", "changed", ["sample_accession"], ["", "Peru"], ["", "Peru"]),
        ("B", "changed", [], ["Chile", "Peru"], ["Chile", "Peru"]),
        ("D", "new", [], [], [""]),
        ("E", "withdrawn", [], ["Peru"], []),
    ]


def test_rows_are_shuffled_once_to_collapse_and_once_to_meet_by_run(spark, sf0001):
    plan = changes.read_export_changes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Join" not in plan
