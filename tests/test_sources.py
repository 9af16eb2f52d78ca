"""Archive and dump sources, delimited readers and the bronze page reader."""

from __future__ import annotations

import zipfile

from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from sluice.plans import registry
from sluice.sources.archives import parse_delimited_lines, read_zip_lines
from sluice.sources.delimited import read_delimited, read_positional
from sluice.sources.dump import read_dump_rows


def test_zip_members_become_lines(spark, scratch):
    for a in range(2):
        with zipfile.ZipFile(f"{scratch}/r{a}.zip", "w") as z:
            z.writestr("K1.csv", f"000000{a}1;NOME ;2;3;10,5;;\n000000{a}2;\"A;B\";2;3;n/d;01;\n")
            z.writestr("K2.csv", f"000000{a}3;X;2;3;1,0;;\r\n")
    open(f"{scratch}/notes.txt", "w").write("not an archive")
    lines = read_zip_lines(spark, scratch)
    rows = parse_delimited_lines(lines, StructType([StructField(c, StringType()) for c in registry.COMPANY_COLUMNS]))
    got = sorted((r.archive, r.member, r.cnpj_basico, r.razao_social_nome_empresarial, r.porte_da_empresa)
                 for r in rows.collect())
    assert len(got) == 6
    assert ("r0.zip", "K1.csv", "00000001", "NOME ", None) in got
    assert ("r1.zip", "K1.csv", "00000012", "A;B", "01") in got


DUMP_SCHEMA = StructType([StructField("code", StringType()), StructField("name", StringType()),
                          StructField("price", DoubleType()), StructField("note", StringType()),
                          StructField("flag", BooleanType())])


def test_dump_rows_keep_strings_intact(spark, scratch):
    insert = ("INSERT INTO `t` VALUES ('a','x,y',1.5,NULL,_binary '\\0'),"
              "('b','it\\'s ),( here',2,'back\\\\slash',_binary '\x01'),('c','(1,5)',-3e2,'',b'1');")
    open(f"{scratch}/dump.sql", "w", encoding="utf-8").write(
        "-- made-up dump for the test\nDROP TABLE IF EXISTS `t`;\nCREATE TABLE `t` (\n  `code` varchar(10)\n);\n"
        + insert + "\nUNLOCK TABLES;\n")
    got = sorted(tuple(r) for r in read_dump_rows(spark, f"{scratch}/dump.sql", DUMP_SCHEMA).collect())
    assert got == [("a", "x,y", 1.5, None, False), ("b", "it's ),( here", 2.0, "back\\slash", True),
                   ("c", "(1,5)", -300.0, "", True)]


def test_delimited_reader_keeps_blanks_and_drops_surplus(spark, scratch):
    open(f"{scratch}/c.txt", "w").write("a|b|c\n 1|x |\n2|y|z|extra\n")
    got = [tuple(r) for r in read_delimited(spark, f"{scratch}/c.txt", sep="|").collect()]
    assert got == [(" 1", "x ", None), ("2", "y", "z")]
    pos = read_positional(spark, f"{scratch}/c.txt", ["p", "q", "r"], sep="|", header=True).collect()
    assert [tuple(r) for r in pos] == got


def test_positional_reader_handles_doubled_quotes(spark, scratch):
    open(f"{scratch}/r.csv", "w").write('1;"say ""hi""; ok";x\n2;plain;\n')
    got = [tuple(r) for r in read_positional(spark, f"{scratch}/r.csv", ["a", "b", "c"]).collect()]
    assert got == [("1", 'say "hi"; ok', "x"), ("2", "plain", None)]


def test_positional_names_tolerate_length_mismatch(spark, scratch):
    open(f"{scratch}/t.csv", "w").write("1;2.5;x\n3;4.0;y\n")
    df = read_positional(spark, f"{scratch}/t.csv", ["a", "b"], infer_types=True)
    assert df.columns == ["a", "b", "_c2"] and df.schema["a"].dataType.typeName() == "integer"


def test_zip_lines_survive_tiny_batches(spark, scratch):
    with zipfile.ZipFile(f"{scratch}/a.zip", "w") as z:
        z.writestr("m1.txt", "".join(f"line {i}\n" for i in range(25)))
        z.writestr("dir/", "")
        z.writestr("m2.txt", "")
    rows = read_zip_lines(spark, scratch, batch_rows=4).collect()
    assert sorted(r.line for r in rows) == sorted(f"line {i}" for i in range(25))
    assert {r.member for r in rows} == {"m1.txt"}


def test_widen_map_with_given_keys(spark):
    from pyspark.sql import functions as F

    from sluice.operators.columns import widen_map
    df = spark.createDataFrame([(1, {"a": "x"}), (2, {"b": "y"}), (3, None)], "id int, m map<string,string>")
    wide = widen_map(df, "m", ["a", "c"], prefix="f_")
    assert wide.columns == ["id", "f_a", "f_c"]
    assert sorted(tuple(r) for r in wide.orderBy(F.col("id")).collect()) == [(1, "x", None), (2, None, None),
                                                                            (3, None, None)]
