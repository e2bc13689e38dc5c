"""Code examples of manual pages and runs that pass every check; all rows are made up for the test."""

from quarry.plans import builds, corpus
from tests.helpers import table_dir


def test_code_examples(spark):
    page = "# One #\r\n```Scala \r\n# no heading\r\nval x\r\n``` \r\n#none\n## Two\n```\n```\n```sh\nlast"
    base = table_dir(spark, {"manual_pages": ([("a", page), ("b", "no code"), ("c", None)], "path string, content string")})
    assert [tuple(r) for r in corpus.page_code_examples(spark, base).orderBy("example_no").collect()] == [
        ("a", 1, "scala", "One #", "# no heading\nval x"), ("a", 2, None, "Two", ""), ("a", 3, "sh", "Two", "last")]


def test_runs_passing_all_checks(spark):
    runs = [(i, " Spark", "m", "t", 1, i != 5, i != 6, False, "o") for i in range(1, 8)]
    body = '<scapegoat><warning level="{}" line="1"/></scapegoat>'.format
    reports = [(1, 1, "t", "xml", body("Info")), (2, 2, "t", "xml", body("Error")), (3, 2, "t", "xml", body("Info")),
               (4, 3, "t", "xml", "<broken"), (5, None, "t", "xml", body("Error")), (6, 5, "t", "xml", body("Info")),
               (7, 6, "t", "xml", body("Info")), (8, 7, "t", "json", "[]"), (9, 7, "t", "json", "[")]
    base = table_dir(spark, {
        "runs": (runs, "run_id long, framework string, model string, task string, attempt int, compiled boolean, "
                       "ran boolean, hand_fixed boolean, output_path string"),
        "lint_reports": (reports, "report_id long, run_id long, tool string, format string, body string")})
    got = builds.runs_passing_all_checks(spark, base).collect()
    assert sorted((r.run_id, r.framework) for r in got) == [(1, "spark"), (7, "spark")]
