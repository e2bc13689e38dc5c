"""Jobs over the records of build-and-run attempts: console-log
diagnostics, outcome classes, scorecards, static-analysis findings and
summaries, log search and per-model reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.line_diff import line_diffs
from quarry.operators.sequence import join_null_safe, neighbours, running_aggregates
from quarry.session import cut_lineage, ship_package
from quarry.sources.tables import read_table

HOUR = 3600 * 1_000_000
ANSI = "\\x1B\\[[0-9;]*m"
DIAGNOSTIC = "(?s)^\\[(error|warn)\\] (.+?):([0-9]+):([0-9]+): (.*)$"
XML_ROOT = "scapegoat"
XML_SCHEMA = ("_count string, _warns string, _errors string, _infos string, "
              "warning array<struct<_line:string,_text:string,_level:string,_file:string,_inspection:string>>")
JSON_SCHEMA = ("array<struct<description:string,severity:string,check_name:string,"
               "location:struct<path:string,lines:struct<begin:string>>>>")
LIKE_PATTERNS = ["%deprecated%", "%not found%", "%is not a member of%"]
EXCEPTION_REGEX = "Exception|Error:"


def _framework(col="framework"):
    return F.lower(F.trim(F.col(col)))


def clean_log_lines(logs: DataFrame) -> DataFrame:
    """Log lines without ANSI colour codes and one trailing CR."""
    return logs.withColumn("clean", F.regexp_replace(F.regexp_replace("line", ANSI, ""), "\\r\\z", ""))


def diagnostics(logs: DataFrame) -> DataFrame:
    """Compiler diagnostics '[error|warn] FILE:LINE:COL: MESSAGE'.

    Repeats of a line are exact copies, so only the few diagnostics are shuffled to drop them."""
    c = clean_log_lines(logs).where(F.col("clean").rlike(DIAGNOSTIC)).dropDuplicates(["run_id", "seq"])
    ext = [F.regexp_extract("clean", DIAGNOSTIC, i) for i in range(1, 6)]
    c = c.select("run_id", "seq", ext[0].alias("level"), ext[1].alias("file"), ext[2].alias("_l"),
                 ext[3].alias("_c"), ext[4].alias("message"))
    return c.select("run_id", "seq", "level", "file", F.expr("try_cast(_l AS INT)").alias("line"),
                    F.expr("try_cast(_c AS INT)").alias("col"), "message")


def build_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics(read_table(spark, base_dir, "build_logs"))


def run_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success rates per framework and model, framework subtotals and a grand total."""
    r = read_table(spark, base_dir, "runs").withColumn("framework", _framework())
    g = r.rollup("framework", "model").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("compiled"), 1)).alias("compiled"),
        F.count(F.when(F.col("hand_fixed"), 1)).alias("hand_fixed"), F.count(F.when(F.col("ran"), 1)).alias("ran"),
        F.count(F.when(F.col("ran").isNull(), 1)).alias("ran_unknown"))
    return g.select("framework", "model", "attempts", "compiled", "hand_fixed", "ran", "ran_unknown",
                    (F.col("compiled") / F.col("attempts")).alias("compile_rate"),
                    (F.col("ran") / F.col("attempts")).alias("run_rate"))


def failure_classes(runs: DataFrame, logs: DataFrame) -> DataFrame:
    diag = diagnostics(logs).where(F.col("level") == "error")
    errs = diag.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_errors"),
                                      F.min_by("message", "seq").alias("first_error"))
    per_run_log = logs.groupBy("run_id").agg(
        F.max(F.col("line").contains("ClassNotFoundException").cast("int")).alias("_cnf"))
    j = runs.join(per_run_log, "run_id", "left").join(errs, "run_id", "left")
    outcome = (F.when(~F.col("compiled"), "compile_error")
               .when(F.col("_cnf") == 1, "missing_main_class")
               .when(F.col("ran"), "ran")
               .when(F.col("ran").isNull(), "unknown")
               .otherwise("runtime_error"))
    return j.select("run_id", outcome.alias("outcome"), F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
                    "first_error", F.col("_cnf").isNotNull().alias("has_log"))


def run_failure_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure_classes(read_table(spark, base_dir, "runs"), read_table(spark, base_dir, "build_logs"))


def xml_root_name(body: Column) -> Column:
    """The name of the root element, or null where the text is not well-formed XML."""
    @F.pandas_udf("string")
    def root_name(bodies: pd.Series) -> pd.Series:
        from xml.parsers import expat

        def name(body):
            names = []
            parser = expat.ParserCreate()
            parser.StartElementHandler = lambda tag, attributes: names or names.append(tag)
            try:
                parser.Parse(body, True)
            except (expat.ExpatError, UnicodeError):
                return None
            return names[0]
        return bodies.map(name, na_action="ignore").astype(object)
    return root_name(body)


def parse_lint_reports(reports: DataFrame) -> DataFrame:
    """Attach ``reason`` (null when readable), header counts and the findings
    array of every report, parsing XML and JSON with built-in parsers."""
    is_xml = F.col("format") == "xml"
    r = reports.withColumn("_root", xml_root_name(F.when(is_xml, F.col("body")))) \
        .withColumn("x", F.when(F.col("_root") == XML_ROOT, F.from_xml("body", XML_SCHEMA))).withColumn(
        "j", F.when(~is_xml, F.from_json("body", JSON_SCHEMA)))
    json_ok = F.json_array_length("body").isNotNull() & F.col("j").isNotNull() & \
        ~F.exists(F.coalesce(F.col("j"), F.array()), lambda e: e.isNull())
    reason = (F.when(F.col("body").isNull(), "null_body")
              .when(is_xml & F.col("_root").isNull(), "malformed_xml")
              .when(is_xml & (F.col("_root") != XML_ROOT), "wrong_root")
              .when((F.col("format") == "json") & ~json_ok, "malformed_json")
              .when(~F.col("format").isin("xml", "json"), "unknown_format"))
    xml_level = {"Error": "error", "Warning": "warning", "Info": "info"}
    json_level = {"major": "error", "minor": "warning", "info": "info"}

    def lvl(col, m):
        e = F.lit(None).cast("string")
        for k, v in m.items():
            e = F.when(col == k, v).otherwise(e)
        return e
    xf = F.transform(F.coalesce(F.col("x.warning"), F.array()), lambda w: F.struct(
        lvl(w["_level"], xml_level).alias("level"), w["_file"].alias("file"),
        w["_line"].alias("line_s"), w["_inspection"].alias("inspection"), w["_text"].alias("text")))
    jf = F.transform(F.coalesce(F.col("j"), F.array()), lambda e: F.struct(
        lvl(e["severity"], json_level).alias("level"), e["location"]["path"].alias("file"),
        e["location"]["lines"]["begin"].cast("string").alias("line_s"), e["check_name"].alias("inspection"),
        e["description"].alias("text")))
    return r.withColumn("reason", reason).withColumn("findings", F.when(is_xml, xf).otherwise(jf))


def lint_findings_of(reports: DataFrame) -> DataFrame:
    p = parse_lint_reports(reports).where(F.col("reason").isNull())
    f = p.select("report_id", "run_id", "tool", F.explode("findings").alias("f"))
    return f.select("report_id", "run_id", "tool", "f.level", "f.file",
                    F.expr("try_cast(f.line_s AS INT)").alias("line"), "f.inspection", "f.text")


def lint_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return lint_findings_of(read_table(spark, base_dir, "lint_reports"))


def lint_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable reports with report_id and reason."""
    p = parse_lint_reports(read_table(spark, base_dir, "lint_reports"))
    return p.where(F.col("reason").isNotNull()).select("report_id", "reason")


def lint_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per tool with unreadable reports and stale XML headers."""
    p = parse_lint_reports(read_table(spark, base_dir, "lint_reports"))
    ok = F.col("reason").isNull()

    def n_level(level):
        return F.size(F.filter("findings", lambda f: f["level"] == level))
    p = p.withColumn("ne", n_level("error")).withColumn("nw", n_level("warning")).withColumn("ni", n_level("info"))

    def differs(header, n):
        return ~F.col(f"x.{header}").try_cast("long").eqNullSafe(n)
    stale = ok & (F.col("format") == "xml") & (
        differs("_count", F.size("findings")) | differs("_errors", F.col("ne"))
        | differs("_warns", F.col("nw")) | differs("_infos", F.col("ni")))
    g = p.groupBy("tool").agg(
        F.count(F.lit(1)).alias("reports"), F.count(F.when(~ok, 1)).alias("unreadable"),
        F.sum(F.when(ok, F.col("ne")).otherwise(0)).cast("long").alias("errors"),
        F.sum(F.when(ok, F.col("nw")).otherwise(0)).cast("long").alias("warnings"),
        F.sum(F.when(ok, F.col("ni")).otherwise(0)).cast("long").alias("infos"),
        F.count(F.when(stale, 1)).alias("stale_headers"))
    return g.select("tool", "reports", "unreadable",
                    (F.col("errors") + F.col("warnings") + F.col("infos")).alias("findings"),
                    "errors", "warnings", "infos", "stale_headers")


def runs_passing_all_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that compile, run, and have readable lint reports without an error."""
    reports = parse_lint_reports(read_table(spark, base_dir, "lint_reports")).where("reason is null and run_id is not null")
    clean = reports.groupBy("run_id").agg(F.count_if(F.exists("findings", lambda f: f["level"] == "error")).alias("n")).where("n = 0")
    return read_table(spark, base_dir, "runs").where("compiled and ran").join(clean, "run_id", "left_semi").select(
        "run_id", _framework().alias("framework"), "model", "task", "attempt", "hand_fixed", "output_path")


def model_pass_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that one of one or three tries at a problem works unaided: per model, and by framework and by task."""
    r = read_table(spark, base_dir, "runs").where("ran is not null").withColumn("framework", _framework())
    problems = r.groupBy("model", "framework", "task").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.expr("ran and not hand_fixed")).alias("c")) \
        .withColumn("p1", F.expr("c / n")) \
        .withColumn("p3", F.expr("case when n >= 3 then 1 - (n - c) / n * ((n - c - 1) / (n - 1)) * ((n - c - 2) / (n - 2)) end"))
    keys = ["model", "framework", "task"]
    return problems.groupingSets([["model", "framework"], ["model", "task"], ["model"]], *keys).agg(
        F.sum("n").alias("n_runs"), F.sum("c").alias("n_passed"),
        F.avg("p1").alias("pass_at_1"), F.avg("p3").alias("pass_at_3"))


def runs_at_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hour, how many runs were active, how many at the same moment, and for how long in total.

    Starts and ends are added up per moment first, and then along time, so a busy hour is shared by many tasks."""
    runs = read_table(spark, base_dir, "runs").where("finished_at > started_at").select("started_at", "finished_at")
    parts = runs.withColumn("hour", F.explode(F.expr(
        "sequence(date_trunc('hour', started_at), date_trunc('hour', finished_at - interval 1 microsecond), interval 1 hour)"))) \
        .select("hour", F.greatest("started_at", "hour").alias("from"),
                F.least("finished_at", F.expr("hour + interval 1 hour")).alias("to"))
    totals = parts.groupBy("hour").agg(F.count(F.lit(1)).alias("n_runs"),
                                       (F.sum(F.unix_micros("to") - F.unix_micros("from")) / 1e6).alias("busy_s"))
    moments = parts.select("hour", F.explode(F.expr("array(struct(from as at, 1 as step), struct(to as at, -1 as step))")).alias("m")) \
        .groupBy("hour", "m.at").agg(F.sum("m.step").alias("step"))
    peaks = running_aggregates(moments, ["hour"], [F.col("at")], {"active": "step"}, None).groupBy("hour").agg(F.max("active").alias("peak"))
    return totals.join(peaks, "hour").select("hour", "n_runs", "peak", "busy_s")


RUNS_AT_ONCE_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, started_at AS s, finished_at AS f FROM runs WHERE finished_at > started_at),
p AS (SELECT id, h AS hour, greatest(s, h) AS s, least(f, h + INTERVAL 1 HOUR) AS f
      FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), f, INTERVAL 1 HOUR)) AS h FROM r) WHERE h < f),
m AS (SELECT a.hour, a.id, count(*) AS active FROM p a JOIN p b ON a.hour = b.hour AND b.s <= a.s AND a.s < b.f GROUP BY ALL)
SELECT hour, count(*) AS n_runs, max(active) AS peak, sum(epoch_us(f) - epoch_us(s)) / 1e6 AS busy_s
FROM p JOIN m USING (hour, id) GROUP BY hour
"""


def fisher_p(n_a: int, n_b: int, k_a: int, k_b: int) -> float:
    """Two-sided exact test that two groups with ``k`` successes of ``n`` share one success rate.

    Neighbouring table probabilities have a simple ratio, so they are summed as logarithms and scaled to one."""
    k = k_a + k_b
    low, high = max(0, k - n_b), min(n_a, k)
    x = np.arange(low, high, dtype=float)
    logs = np.cumsum(np.append(0.0, np.log((n_a - x) * (k - x)) - np.log((x + 1) * (n_b - k + x + 1))))
    chances = np.exp(logs - logs.max())
    return float(min(1.0, chances[logs <= logs[k_a - low] + 1e-7].sum() / chances.sum()))


def model_success_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two models of a framework, whether their rates of working programs differ by more than chance.

    Runs are added up per model first; only those totals are paired."""
    @F.pandas_udf("double")
    def p_value(n_a: pd.Series, n_b: pd.Series, k_a: pd.Series, k_b: pd.Series) -> pd.Series:
        return pd.Series([fisher_p(*t) for t in zip(n_a, n_b, k_a, k_b)], dtype=float)

    ship_package(spark)
    totals = read_table(spark, base_dir, "runs").where("ran is not null").groupBy(_framework().alias("framework"), "model") \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.expr("ran and not hand_fixed")).alias("k"))
    a, b = (totals.select("framework", *(F.col(c).alias(f"{c}_{x}") for c in ("model", "n", "k"))) for x in "ab")
    return a.join(b, "framework").where("model_a < model_b").select(
        "framework", "model_a", "model_b", "n_a", "n_b", "k_a", "k_b", p_value("n_a", "n_b", "k_a", "k_b").alias("p_value"))


def log_line_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: lines, lines matching any LIKE pattern, lines matching the regex."""
    d = read_table(spark, base_dir, "build_logs").dropDuplicates(["run_id", "seq"])
    like_any = F.col("line").like(LIKE_PATTERNS[0])
    for p in LIKE_PATTERNS[1:]:
        like_any = like_any | F.col("line").like(p)
    return d.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                   F.count(F.when(like_any, 1)).alias("n_like_any"),
                                   F.count(F.when(F.col("line").rlike(EXCEPTION_REGEX), 1)).alias("n_exception"))


def run_lint_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window join: runs and lint reports of the same run in the same hour."""
    r = read_table(spark, base_dir, "runs").select("run_id", F.date_trunc("hour", "started_at").alias("window_start"))
    lr = read_table(spark, base_dir, "lint_reports").where(F.col("run_id").isNotNull()).select(
        "run_id", "report_id", "tool", F.date_trunc("hour", "generated_at").alias("window_start"))
    return r.join(lr, ["run_id", "window_start"]).select("run_id", "report_id", "window_start", "tool")


def model_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: runs, outcomes, compiler errors, most frequent error and lint findings."""
    runs = read_table(spark, base_dir, "runs")
    logs = read_table(spark, base_dir, "build_logs")
    fc = failure_classes(runs, logs).join(runs.select("run_id", "model"), "run_id")
    base = fc.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(F.when(F.col("outcome") == "ran", 1)).alias("n_ran"),
        F.count(F.when(F.col("outcome") == "compile_error", 1)).alias("n_compile_error"),
        F.sum("n_errors").cast("long").alias("n_errors"))
    errs = diagnostics(logs).where(F.col("level") == "error").join(runs.select("run_id", "model"), "run_id")
    per_msg = errs.groupBy("model", "message").agg(F.count(F.lit(1)).alias("c"))
    top = per_msg.groupBy("model").agg(
        F.min_by("message", F.struct((-F.col("c")).alias("nc"), F.col("message"))).alias("top_error"))
    lint = lint_findings_of(read_table(spark, base_dir, "lint_reports")).join(
        runs.select("run_id", "model"), "run_id").groupBy("model").agg(F.count(F.lit(1)).alias("lint_findings"))
    j = join_null_safe(join_null_safe(base, top, ["model"], "left"), lint, ["model"], "left")
    return j.select("model", "n_runs", "n_ran", "n_compile_error", "n_errors", "top_error",
                    F.coalesce("lint_findings", F.lit(0)).cast("long").alias("lint_findings"))



_DIAG_SQL = r"""
SELECT run_id, seq, regexp_extract(c, '^\[(error|warn)\] (.+?):([0-9]+):([0-9]+): (.*)$', 1) AS level,
       regexp_extract(c, '^\[(error|warn)\] (.+?):([0-9]+):([0-9]+): (.*)$', 2) AS file,
       TRY_CAST(regexp_extract(c, '^\[(error|warn)\] (.+?):([0-9]+):([0-9]+): (.*)$', 3) AS INTEGER) AS line,
       TRY_CAST(regexp_extract(c, '^\[(error|warn)\] (.+?):([0-9]+):([0-9]+): (.*)$', 4) AS INTEGER) AS col,
       regexp_extract(c, '^\[(error|warn)\] (.+?):([0-9]+):([0-9]+): (.*)$', 5) AS message
FROM (SELECT run_id, seq, regexp_replace(regexp_replace(line, '\x1B\[[0-9;]*m', '', 'g'), '\r$', '') AS c
      FROM (SELECT DISTINCT ON (run_id, seq) * FROM build_logs))
WHERE regexp_matches(c, '^\[(error|warn)\] (.+?):([0-9]+):([0-9]+): (.*)$', 's')
"""

BUILD_DIAGNOSTICS_SQL = _DIAG_SQL

RUN_SCORECARD_SQL = """
SELECT lower(trim(framework)) AS framework, model, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE compiled)::BIGINT AS compiled, count(*) FILTER (WHERE hand_fixed)::BIGINT AS hand_fixed,
       count(*) FILTER (WHERE ran)::BIGINT AS ran, count(*) FILTER (WHERE ran IS NULL)::BIGINT AS ran_unknown,
       (count(*) FILTER (WHERE compiled)) / count(*) AS compile_rate,
       (count(*) FILTER (WHERE ran)) / count(*) AS run_rate
FROM runs GROUP BY ROLLUP (lower(trim(framework)), model)
"""

MODEL_PASS_AT_K_SQL = """
WITH p AS (SELECT model, lower(trim(framework)) AS framework, task, count(*) AS n,
                  count(*) FILTER (WHERE ran AND NOT hand_fixed) AS c
           FROM runs WHERE ran IS NOT NULL GROUP BY ALL)
SELECT model, framework, task, sum(n)::BIGINT AS n_runs, sum(c)::BIGINT AS n_passed, avg(c / n) AS pass_at_1,
       avg(CASE WHEN n - c < 3 THEN 1 ELSE 1 - (1 - c / n) * (1 - c / (n - 1)) * (1 - c / (n - 2)) END)
           FILTER (WHERE n >= 3) AS pass_at_3
FROM p GROUP BY GROUPING SETS ((model, framework), (model, task), (model))
"""

RUN_FAILURE_CLASSES_SQL = f"""
WITH d AS ({_DIAG_SQL}),
e AS (SELECT run_id, count(*) AS n_errors, arg_min(message, seq) AS first_error FROM d
      WHERE level = 'error' GROUP BY run_id),
l AS (SELECT run_id, bool_or(contains(line, 'ClassNotFoundException')) AS cnf FROM build_logs GROUP BY run_id)
SELECT r.run_id,
       CASE WHEN NOT compiled THEN 'compile_error' WHEN l.cnf THEN 'missing_main_class' WHEN ran THEN 'ran'
            WHEN ran IS NULL THEN 'unknown' ELSE 'runtime_error' END AS outcome,
       coalesce(e.n_errors, 0)::BIGINT AS n_errors, e.first_error, l.run_id IS NOT NULL AS has_log
FROM runs r LEFT JOIN l USING (run_id) LEFT JOIN e USING (run_id)
"""

LOG_LINE_SEARCH_SQL = """
SELECT run_id, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line LIKE '%deprecated%' OR line LIKE '%not found%'
                        OR line LIKE '%is not a member of%')::BIGINT AS n_like_any,
       count(*) FILTER (WHERE regexp_matches(line, 'Exception|Error:'))::BIGINT AS n_exception
FROM (SELECT DISTINCT ON (run_id, seq) * FROM build_logs) GROUP BY run_id
"""

RUN_LINT_WINDOW_JOIN_SQL = """
SELECT r.run_id, l.report_id, date_trunc('hour', r.started_at) AS window_start, l.tool
FROM runs r JOIN lint_reports l ON r.run_id = l.run_id
 AND date_trunc('hour', r.started_at) = date_trunc('hour', l.generated_at)
"""


def run_lint_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether static analysis looked at a run within its first hour; null if a report without run id may be about it."""
    runs = read_table(spark, base_dir, "runs").select("run_id", F.unix_micros("started_at").alias("start"))
    reports = read_table(spark, base_dir, "lint_reports").select("run_id", F.unix_micros("generated_at").alias("at"))
    own = runs.join(reports, "run_id").where((F.col("at") >= F.col("start")) & (F.col("at") <= F.col("start") + HOUR)) \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_reports"))
    # An hour from the start ends in the next clock hour, so the last nameless report of one
    # clock hour and the first of the next say whether there is any in between.
    nameless = reports.where("run_id is null").groupBy(F.floor(F.col("at") / HOUR).alias("hour")).agg(
        F.max("at").alias("last"), F.min("at").alias("first"))
    runs = runs.withColumn("hour", F.floor(F.col("start") / HOUR)) \
        .join(nameless.select("hour", "last"), "hour", "left") \
        .join(nameless.select((F.col("hour") - 1).alias("hour"), "first"), "hour", "left") \
        .join(own, "run_id", "left")
    unknown = F.coalesce(F.col("last") >= F.col("start"), F.lit(False)) | F.coalesce(F.col("first") <= F.col("start") + HOUR, F.lit(False))
    return runs.select("run_id", F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
                       F.when(F.col("n_reports") > 0, True).when(~unknown, False).alias("linted"))


def earlier_tries(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """``run_id, previous_run_id`` of every run with a log and the one before it by the same person for the same task."""
    keys = ["submitted_by", "framework", "model", "task"]
    logged = runs.join(logs.select("run_id").distinct(), "run_id", "left_semi").withColumn("framework", _framework())
    placed = neighbours(logged.select(*keys, "started_at", "run_id"), keys, [F.col("started_at"), F.col("run_id")], ["run_id"])
    return placed.where("prev_run_id is not null").select("run_id", F.col("prev_run_id").alias("previous_run_id"))


def run_repair_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compiler errors that each further try fixed, kept or made."""
    logs = read_table(spark, base_dir, "build_logs")
    tries = cut_lineage(earlier_tries(read_table(spark, base_dir, "runs"), logs))
    errors = diagnostics(logs).where("level = 'error'").select("run_id", "message").distinct()
    later = tries.join(errors, "run_id").select("run_id", "previous_run_id", "message", F.lit(1).alias("side"))
    earlier = tries.join(errors.withColumnRenamed("run_id", "previous_run_id"), "previous_run_id") \
        .select("run_id", "previous_run_id", "message", F.lit(2).alias("side"))
    change = F.element_at(F.array(*map(F.lit, ("new", "fixed", "kept"))), F.sum("side").cast("int"))
    return later.unionByName(earlier).groupBy("run_id", "previous_run_id", "message").agg(change.alias("change"))


def run_log_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The console log of each further try, line by line against the log of the try before."""
    logs = read_table(spark, base_dir, "build_logs")
    tries = cut_lineage(earlier_tries(read_table(spark, base_dir, "runs"), logs))
    lines = clean_log_lines(logs).dropDuplicates(["run_id", "seq"]).select("run_id", "seq", F.col("clean").alias("line"))
    earlier = tries.join(lines.withColumnRenamed("run_id", "previous_run_id"), "previous_run_id")
    return line_diffs(earlier, tries.join(lines, "run_id"), ["run_id", "previous_run_id"])


RUN_LINT_COVERAGE_SQL = """
SELECT r.run_id, count(l.report_id) FILTER (l.run_id = r.run_id)::BIGINT AS n_reports,
       CASE WHEN count(l.report_id) FILTER (l.run_id = r.run_id) > 0 THEN true
            WHEN count(l.report_id) FILTER (l.run_id IS NULL) = 0 THEN false END AS linted
FROM runs r LEFT JOIN lint_reports l ON l.generated_at BETWEEN r.started_at AND r.started_at + INTERVAL 1 HOUR
GROUP BY r.run_id
"""

RUN_REPAIR_CHANGES_SQL = f"""
WITH d AS ({BUILD_DIAGNOSTICS_SQL}), e AS (SELECT DISTINCT run_id, message FROM d WHERE level = 'error'),
t AS (SELECT run_id, lag(run_id) OVER (PARTITION BY submitted_by, lower(trim(framework)), model, task ORDER BY started_at, run_id)
             AS previous_run_id FROM runs WHERE run_id IN (SELECT run_id FROM build_logs)),
b AS (SELECT t.*, message, 1 AS side FROM t JOIN e USING (run_id) UNION ALL
      SELECT t.*, message, 2 FROM t JOIN e ON e.run_id = t.previous_run_id)
SELECT run_id, previous_run_id, message, CASE sum(side) WHEN 1 THEN 'new' WHEN 2 THEN 'fixed' ELSE 'kept' END AS change
FROM b WHERE previous_run_id IS NOT NULL GROUP BY ALL
"""
