"""End-to-end jobs on small workbooks and staging folders built here."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

import pytest

from tillpark.plans import jobs
from tillpark.schemas import EXPENSE_COLUMNS, LINE_COLUMNS, TALLY_COLUMNS, TICKET_COLUMNS

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _col(i: int) -> str:
    return chr(65 + i) if i < 26 else "A" + chr(65 + i - 26)


def _sheet(header, rows) -> str:
    def cells(n, values):
        return "".join(
            f'<c r="{_col(i)}{n}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
            for i, v in enumerate(values) if v is not None
        )
    body = [f'<row r="1">{cells(1, ["Reporte"])}</row>', f'<row r="2">{cells(2, header)}</row>']
    body += [f'<row r="{n}">{cells(n, r)}</row>' for n, r in enumerate(rows, start=3)]
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def write_workbook(path: str, sheets: dict[str, tuple[list, list]]) -> None:
    """A minimal .xlsx with inline strings; ``sheets`` maps name to (header, rows)."""
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        names = list(sheets)
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{rel}"><sheets>'
                   + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(names)))
                   + "</Relationships>")
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", _sheet(*sheets[n]))


def ticket(id_, opened, total):
    values = dict.fromkeys(TICKET_COLUMNS)
    values.update(id=str(id_), fecha_ingreso=opened, total=total, tipo_venta="Local", metodo_pago="Efectivo")
    return [values[c] for c in TICKET_COLUMNS]


def line(id_, opened, product, section, price):
    values = dict.fromkeys(LINE_COLUMNS)
    values.update(id=str(id_), fecha_ingreso=opened, producto=product, seccion=section, precio=price, tipo_venta="Local")
    return [values[c] for c in LINE_COLUMNS]


def build(folder, tickets, lines, ticket_header=TICKET_COLUMNS):
    sales, cash = f"{folder}/sales", f"{folder}/cash"
    os.makedirs(sales)
    os.makedirs(cash)
    write_workbook(f"{sales}/ventas.xlsx", {
        "Transacciones": (list(ticket_header), tickets),
        "Items": (list(LINE_COLUMNS), lines),
        "Items conteo": (list(TALLY_COLUMNS), [["Pan", "Bollo", "3", "2", "900"]]),
    })
    write_workbook(f"{cash}/caja.xlsx", {"Item egresos": (list(EXPENSE_COLUMNS), [["GAS", "100"], ["GAS", None]])})
    return sales, cash


DAY = "02/01/2024 10:00"


def test_extract_with_no_valid_ticket_writes_nothing(spark, tmp_folder):
    sales, cash = build(tmp_folder, [ticket(1, DAY, "-5")], [line(1, DAY, "Bollo", "Pan", "100")])
    root = f"{tmp_folder}/layers"
    with pytest.raises(Exception, match="no valid ticket"):
        jobs.extract_job(spark, sales, cash, root)
    assert not os.path.exists(f"{root}/staging") and not os.path.exists(f"{root}/raw")


def test_sheet_of_wrong_width_fails(spark, tmp_folder):
    sales, cash = build(tmp_folder, [ticket(1, DAY, "5") + ["extra"]], [], ticket_header=list(TICKET_COLUMNS) + ["extra"])
    with pytest.raises(Exception, match="header columns"):
        jobs.extract_job(spark, sales, cash, f"{tmp_folder}/layers")


def test_command_line_report(spark, sf001, tmp_folder, capsys):
    from tillpark.__main__ import main

    main(["report", "revenue_by_daypart", "--exports", sf001])
    assert "franja_horaria" in capsys.readouterr().out
    main(["report", "revenue_by_daypart", "--exports", sf001, "--output", f"{tmp_folder}/daypart"])
    assert spark.read.parquet(f"{tmp_folder}/daypart").count() == 5


def test_refresh_restarted_equals_uninterrupted(spark, tmp_folder):
    sales, cash = build(tmp_folder, [ticket(1, DAY, "100"), ticket(2, "mar 03/01/2024 19:10", "80"), ticket(2, DAY, "80")],
                        [line(1, DAY, "Bollo", "Pan", "100"), line(2, DAY, "Té", "Bebidas", "40")])
    stopped, clean = f"{tmp_folder}/stopped", f"{tmp_folder}/clean"
    jobs.extract_job(spark, sales, cash, stopped)  # a first run that stopped after extracting
    restarted = [tuple(r) for r in jobs.refresh_all_layers(spark, sales, cash, stopped).collect()]
    uninterrupted = [tuple(r) for r in jobs.refresh_all_layers(spark, sales, cash, clean).collect()]
    assert restarted == uninterrupted
    for layer in ("processed/transactions", "processed/items", "processed/products", "processed/daily",
                  "reports/revenue_by_month", "reports/top_products", "staging/transactions"):
        assert _layer_rows(spark, f"{stopped}/{layer}") == _layer_rows(spark, f"{clean}/{layer}"), layer


def _layer_rows(spark, folder):
    if "/staging/" in folder:
        lines = []
        for name in os.listdir(folder):
            if name.endswith(".csv"):
                with open(os.path.join(folder, name)) as f:
                    lines += f.read().splitlines()
        return sorted(lines)
    return sorted(map(str, spark.read.parquet(folder).collect()))
