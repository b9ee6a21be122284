"""Round trips of the file sources: Latin-1 delimited text, fixed-width
dictionaries, ZIP members and JSON-lines prompt records. Every file here is
made up for the test."""

import io
import os
import zipfile

import pytest

from conftest import data_dir
from varzea.plans import core, published
from varzea.plans.assessments import read_prompt_records
from varzea.plans.cleaning import diagnosis_dictionary, municipality_dim, procedure_dictionary
from varzea.sources.files import Member, archive_members, delimited_rows, file_lines, missing_members, read_delimited, read_files


def test_latin1_semicolon_csv(spark, tmp_dir):
    path = os.path.join(tmp_dir, "mun.csv")
    with open(path, "wb") as f:
        f.write("CO_MUNICIP;DS_NOME\n130260;Manaus\n130010; Alvarães \n;Sem código\n".encode("latin-1"))
    raw = read_delimited(spark, path, sep=";", encoding="latin-1")
    assert raw.schema.simpleString() == "struct<CO_MUNICIP:string,DS_NOME:string>"
    rows = sorted(tuple(r) for r in municipality_dim(raw).collect())
    assert rows == [("130010", "Alvarães", "13"), ("130260", "Manaus", "13")]


def _fixed(lines):
    return "\n".join(lines).encode("latin-1") + b"\n"


def test_fixed_width_dictionary_from_text_file(spark, tmp_dir):
    path = os.path.join(tmp_dir, "cid.txt")
    with open(path, "wb") as f:
        f.write(_fixed(["A00 Cólera", "a001Cólera clássica", "A00 Outro nome", "    ", "X1", "#abc"]))
    lines = file_lines(read_files(spark, path))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5, 6]
    d = {r.DIAG_PRINC: r.DESC_DIAG for r in diagnosis_dictionary(lines).collect()}
    assert d == {"A00": "Cólera", "A001": "Cólera clássica", "X1": "", "#ABC": ""}


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, content in members.items():
            z.writestr(name, content)
    return bytearray(buf.getvalue())


FILES = "path string, content binary"


def test_zip_members_found_by_suffix(spark, tmp_dir):
    lines = _fixed(["0301100039PRESSÃO ARTERIAL", "0301100039AFERIÇÃO DE PRESSÃO", "9999999999OUTRO"])
    with open(os.path.join(tmp_dir, "proc.zip"), "wb") as f:
        f.write(_zip({"x/2025_TB_PROC.TXT": lines, "readme.txt": b"nada"}))
    wanted = [Member("proc.zip", "tb_proc.txt", anywhere=True), Member("proc.zip", "absent.txt"), Member("none.zip", "a")]
    found = archive_members(read_files(spark, os.path.join(tmp_dir, "proc.zip")), wanted)
    assert {(r.member, r.path) for r in found.collect()} == {("tb_proc.txt", "x/2025_TB_PROC.TXT"), ("absent.txt", None)}
    assert {tuple(r) for r in missing_members(found, wanted).collect()} == {
        ("proc.zip", "absent.txt", "member"), ("none.zip", "a", "archive"),
    }
    d = {r.PROC_ID: r.NO_PROCEDIMENTO for r in procedure_dictionary(file_lines(found.filter("path IS NOT NULL"))).collect()}
    assert d == {"0301100039": "AFERIÇÃO DE PRESSÃO"}


def test_member_rules():
    names = ["old/tb.txt", "TB.txt", "tb.txt"]
    assert Member("a", "tb.txt").found_in(names) == "tb.txt"
    assert Member("a", "tb.txt").found_in(names[:2]) == "TB.txt"
    assert Member("a", "tb.txt").found_in(names[:1]) is None
    assert Member("a", "tb.txt", anywhere=True).found_in(names[:2]) == "old/tb.txt"


def test_delimited_files_of_differing_layouts(spark):
    """Quoted separators, doubled quotes and line ends, missing columns, short lines."""
    files = [
        ("a.csv", bytearray('\ufeffCNES,NAME\r\n001,"Posto ""São João"", sede"\r\n\r\n 2 ,\r\n'.encode())),
        ("b.csv", bytearray('EXTRA,NAME,CNES\nx,"two\nlines",003\ny\n'.encode())),
        ("empty.csv", bytearray(b"")), ("none.csv", None), ("header.csv", bytearray(b"CNES,NAME\n")),
        ("long.csv", bytearray(b"CNES\n" + b"9" * 300_000)),
    ]
    rows = delimited_rows(spark.createDataFrame(files, FILES), ["CNES", "NAME", "BEDS"]).collect()
    assert {tuple(r) for r in rows if r.path != "long.csv"} == {
        ("a.csv", "001", 'Posto "São João", sede', None), ("a.csv", " 2 ", None, None),
        ("b.csv", "003", "two\nlines", None), ("b.csv", None, None, None),
    }
    assert [len(r.CNES) for r in rows if r.path == "long.csv"] == [300_000]


def test_lookups_from_archives(spark, tmp_dir):
    towns = "DS_NOME;CO_MUNICIP\n Alvarães ;130010\n;130020\nManaus; 130260\nManaus;130260\n".encode("latin-1")
    files = [
        ("t/base_territorial.zip", _zip({"sub/tb_municip.csv": b"CO_MUNICIP;DS_NOME\n1;no\n", "TB_MUNICIP.CSV": towns})),
        ("t/tabela_unificada.zip", _zip({"2025_tb_cid.txt": _fixed(["A00 Cólera", "A00 Outra"])})),
    ]
    out = os.path.join(tmp_dir, "lookups")
    missing = published.write_lookups(spark.createDataFrame(files, FILES), out)
    assert [tuple(r) for r in missing.collect()] == [("tabela_unificada.zip", "tb_procedimento.txt", "member")]
    assert {tuple(r) for r in published.stored_lookups(spark, out).collect()} == {
        ("municipality", "130010", "Alvarães"), ("municipality", "130260", "Manaus"), ("diagnosis", "A00", "Cólera"),
    }


def _registry(**months):
    """Registry files of a made-up state, one for each month: lines of CNES,
    municipality and type."""
    return [
        (f"cnes/ST/AM/{m[1:5]}/{m[5:]}/x.csv", bytearray("\n".join(["CNES,CODUFMUN,TP_UNID", *lines]).encode()))
        for m, lines in months.items()
    ]


def test_registry_extracts_by_path(spark, tmp_dir):
    files = _registry(m202412=["1,130010,02"], m202512=["1,130010,02", "1,130010,02"]) + [
        ("cnes/ST/PA/2025/12/x.csv", bytearray(b"CNES\n9\n")), ("cnes/LT/AM/2025/12/x.csv", bytearray(b"CNES\n8\n")),
    ]
    frame = spark.createDataFrame(files, FILES)
    stored = published.stored_registry(frame, tmp_dir)
    assert [(r.extract_month, r.CNES, r.TP_UNID, r.FANTASIA) for r in stored.collect()] == [("2025-12", "1", "02", None)] * 2
    again = published.stored_registry(frame.limit(0), tmp_dir)
    assert again.count() == 2, "the stored copy is used again"
    assert published.stored_registry(frame, tmp_dir, years=None).count() == 3
    assert published.stored_registry(frame, tmp_dir, state="XX").count() == 0


def test_registry_history(spark):
    """Facility 1 leaves and returns, 2 changes its type, 3 has two lines in a month
    and a month without files between; a file without lines still is a month."""
    files = _registry(
        m202501=["1,130010,02", "2,130010,02", "3,130010,02"],
        m202502=["2,130010, 05", "3,130010,05", "3,130010,02", ",130010,02"],
        m202504=["1,130010,02", "2,130010,05", "3,130010,02"],
        m202506=[],
    )
    frame = spark.createDataFrame(files, FILES)
    history = published.facility_registry_history(published.registry_extracts(frame, years=None, months=None), published.registry_months(frame))
    found = [(r.CNES[-1], r.version, r.TP_UNID, r.first_month, r.last_month, r.is_current, r.cause) for r in history.collect()]
    assert sorted(found) == [
        ("1", 1, "02", "2025-01", "2025-01", False, "first"), ("1", 2, "02", "2025-04", "2025-04", False, "returned"),
        ("2", 1, "02", "2025-01", "2025-01", False, "first"), ("2", 2, "05", "2025-02", "2025-04", False, "changed"),
        ("3", 1, "02", "2025-01", "2025-04", False, "first"),
    ]


def test_layers_are_written(spark, tmp_dir):
    """All layers of a small data set, and an error without facility names."""
    gates = core.write_layers(spark, data_dir("sf0.001"), tmp_dir)
    assert gates.filter("removed > 0").count() > 0
    gold = spark.read.parquet(os.path.join(tmp_dir, "monitoring_table"))
    assert gold.count() == core.monitoring_table_job(spark, data_dir("sf0.001")).count() > 0
    with pytest.raises(FileNotFoundError):
        core.write_layers(spark, tmp_dir, tmp_dir)


def test_prompt_records_keep_malformed_lines_apart(spark, tmp_dir):
    path = os.path.join(tmp_dir, "prompts.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"id": "a", "meta": {"cnes": "0000001", "season": "Cheia"}, "prompt": "Olá\\nmundo"}\n')
        f.write('{"id": "b", "prompt": "", "config": {"model": "m", "temperature": 0.2, "max_output_tokens": 8}}\n')
        f.write('{"id": "c", "prompt": "   "}\n')
        f.write("{not json\n")
    records, malformed = read_prompt_records(spark, path)
    rows = {r.id: r for r in records.collect()}
    assert rows["a"].municipality == "Unknown" and rows["a"].competence == "N/A" and rows["a"].season == "Cheia"
    assert rows["a"].has_prompt and not rows["b"].has_prompt and rows["c"].has_prompt
    assert rows["b"].max_output_tokens == 8 and rows["a"].model is None
    assert [r.line for r in malformed.collect()] == ["{not json"]
