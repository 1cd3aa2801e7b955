"""Parsing and warehouse loads: edge lines, layouts and round trips."""

import glob
import gzip
import os

import pytest

from shipment_analytics.operators.parse import parse_documents, parse_shipments
from tests.oracle import  explain


def _line(fields):
    return "\t".join(fields)


def _fields(**over):
    base = ["null"] * 42
    for pos, value in over.items():
        base[int(pos[1:])] = value
    return base


@pytest.fixture()
def edge_lines(spark):
    # Lines made up for the test, several of them deliberately malformed.
    good = _fields(p0="RA0000001", p8="+5", p16="BROOKLYN", p18="007", p22="00406036301", p23="HYDROCODONE",
                   p24="1e3", p29="NULL", p30="01052007", p32="1.5d", p33="42")
    rows = [
        (1, _line(good)),
        (2, ""),                                   # blank line
        (3, "\t\t\t"),                             # only tabs
        (4, "A\tB\t\t"),                           # trailing empty fields
        (5, _line(_fields(p8="1.0", p18="2147483648", p22="12AB", p24="nan", p30="null"))),
        (6, _line(_fields(p8="1,000", p30="1262012", p24="inf"))),
        (7, " RA2 \r"),                            # outer spaces and a carriage return
        (8, '"quoted\tnext'),                      # a quote is an ordinary character
        (9, _line(good) + "\textra\tfields"),
        (10, _line(_fields(p16="", p30="02302012"))),
    ]
    return spark.createDataFrame(rows, "line_id long, value string")


def test_edge_lines(spark, edge_lines):
    got = {r.line_id: r for r in parse_shipments(edge_lines, keep=("line_id",)).collect()}
    assert len(got) == 10
    g = got[1]
    assert (g.noReporterDEA, g.reporterZip, g.buyerZip, g.NDC, g.quantity, g.strength, g.dosageUnit) == (
        "RA0000001", 5, 7, 406036301, 1000.0, "NULL", 1.5)
    assert (g.transactionMonth, g.transactionDay, g.transactionYear) == ("01", "05", "2007")
    assert g.reporterName is None and g.transactionID == 42
    assert len(g.transactionHour) == 2 and 0 <= int(g.transactionHour) <= 23
    assert got[2].noReporterDEA == "" and got[2].reporterBusAct is None
    assert got[3].noReporterDEA is None and got[3].transactionHour is not None
    assert (got[4].noReporterDEA, got[4].reporterBusAct, got[4].reporterName) == ("A", "B", None)
    five = got[5]
    assert (five.reporterZip, five.buyerZip, five.NDC, five.quantity, five.transactionDate) == (None, None, None, None, None)
    assert (five.transactionMonth, five.transactionDay, five.transactionYear) == ("nu", "ll", "")
    six = got[6]
    assert (six.reporterZip, six.quantity, six.transactionMonth, six.transactionDay, six.transactionYear) == (
        None, None, "12", "62", "012")
    assert got[7].noReporterDEA == "RA2"
    assert (got[8].noReporterDEA, got[8].reporterBusAct) == ('"quoted', "next")
    assert got[9].dos is None and got[9].noReporterDEA == "RA0000001"
    assert got[10].buyerCity == "" and got[10].transactionDate == "02302012"


def test_documents_have_no_hour(spark, edge_lines):
    assert "transactionHour" not in parse_documents(edge_lines).columns
    assert len(parse_documents(edge_lines).columns) == 45


def test_parse_has_no_python(spark, edge_lines):
    plan = explain(parse_shipments(edge_lines))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")
