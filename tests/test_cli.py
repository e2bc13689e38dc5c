"""The command-line word count: argument check and per-profile outputs."""

import glob
import os
import tempfile

from quarry import jobs


def test_wrong_argument_count_exits_1(capsys):
    assert jobs.main(["space", "only-one-path"]) == 1
    assert "usage" in capsys.readouterr().err


def test_profiles_write_their_formats(spark):
    d = tempfile.mkdtemp(prefix="quarry-cli-")
    src = os.path.join(d, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("Hello World Bye World\nHello Hadoop Goodbye Hadoop\n")

    def text_of(out):
        parts = sorted(glob.glob(os.path.join(out, "part-*")))
        return "".join(open(p, encoding="utf-8").read() for p in parts)
    jobs.run(spark, "space", src, os.path.join(d, "space"))
    t = text_of(os.path.join(d, "space"))
    assert t.startswith("value,count\n") and "Hadoop,2" in t and len(glob.glob(os.path.join(d, "space", "part-*"))) == 1
    jobs.run(spark, "nonword", src, os.path.join(d, "nonword"))
    assert sorted(text_of(os.path.join(d, "nonword")).split("\n"))[1:] == [
        "bye 1", "goodbye 1", "hadoop 2", "hello 2", "world 2"]
    jobs.run(spark, "nonword_rolling", src, os.path.join(d, "rolling"))
    assert sorted(text_of(os.path.join(d, "rolling")).split()) == sorted(
        ["(bye,1)", "(goodbye,1)", "(hadoop,1)", "(hadoop,2)", "(hello,1)", "(hello,2)", "(world,1)", "(world,2)"])
