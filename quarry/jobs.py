"""Command-line word count: ``python -m quarry.jobs PROFILE INPUT OUTPUT``.

Each profile fixes the token rule, what is emitted and the output format:

=====================  ==============================  ===============================
profile                tokens                          output
=====================  ==============================  ===============================
space                  single spaces, case kept        one CSV file, header value,count
whitespace             ASCII whitespace runs           CSV part files, no header
whitespace_snapshot    ASCII whitespace runs           a CSV snapshot per micro-batch
nonword                lower-case [a-z0-9_] runs       text lines ``word count``
lower_rolling          lower-case, whitespace runs     every update as ``word,count``
nonword_rolling        lower-case [a-z0-9_] runs       every update as ``(word,count)``
=====================  ==============================  ===============================

An existing output path is an error.  A wrong argument count prints the
usage and exits with status 1.
"""

from __future__ import annotations

import os
import sys

from quarry.operators import sinks
from quarry.operators import wordcount as wc
from quarry.session import get_session
from quarry.sources.text import scan_text

PROFILES = {
    "space": ("space", "final", sinks.sink_csv_single),
    "whitespace": ("whitespace", "final", sinks.sink_csv_parts),
    "nonword": ("nonword", "final", sinks.sink_delimited),
    "lower_rolling": ("lower_whitespace", "rolling", sinks.sink_csv_parts),
    "nonword_rolling": ("nonword", "rolling", sinks.sink_tuple_text),
}

USAGE = "usage: python -m quarry.jobs PROFILE INPUT OUTPUT"


def run(spark, profile: str, input_path: str, output_path: str):
    """Run one profile over the text files at ``input_path``."""
    if profile == "whitespace_snapshot":
        from quarry.streaming import wordcount as sw
        q = sw.snapshot_word_count(sw.stream_scan_text(spark, input_path), output_path,
                                   os.path.join(output_path + "-checkpoint"), "whitespace")
        q.awaitTermination()
        return
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of "
                         f"{sorted(PROFILES) + ['whitespace_snapshot']}")
    rule, emits, sink = PROFILES[profile]
    lines = scan_text(spark, input_path)
    result = wc.word_count(lines, rule) if emits == "final" else wc.rolling_counts(lines, rule)
    sink(result, output_path)


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(USAGE, file=sys.stderr)
        return 1
    spark = get_session()
    try:
        run(spark, *argv)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
