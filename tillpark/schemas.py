"""Column layouts of the ERP exports and of the staged and processed tables."""

from __future__ import annotations

from pyspark.sql import types as T

from tillpark.functions.money import MONEY, MONEY_SUM

# Columns of the "Transacciones" sheet, named by position.
TICKET_COLUMNS = (
    "id",
    "fecha_ingreso",
    "fecha_completado",
    "duracion",
    "dia_semana",
    "semana",
    "operador",
    "cliente",
    "correo",
    "telefono",
    "tipo_venta",
    "mesa",
    "total",
    "subtotal",
    "metodo_pago",
    "repartidor",
    "direccion",
    "costo_reparto",
    "descuento",
    "propina",
    "metodo_propina",
    "comentario",
    "boleta",
    "total_boleta",
    "iva",
    "medio_venta",
)

# Columns of the "Items" sheet, named by position.
LINE_COLUMNS = (
    "id",
    "fecha_ingreso",
    "fecha_completado",
    "duracion",
    "dia_semana",
    "semana",
    "operador",
    "cliente",
    "correo",
    "telefono",
    "tipo_venta",
    "producto",
    "seccion",
    "comentario_item",
    "precio",
    "descuento",
    "comentario_pedido",
)

TALLY_COLUMNS = ("seccion", "item", "cantidad", "n_transacciones", "total")
EXPENSE_COLUMNS = ("item", "total")

# Sheet names inside the ERP workbooks.
TICKET_SHEET = "Transacciones"
LINE_SHEET = "Items"
TALLY_SHEET = "Items conteo"
EXPENSE_SHEET = "Item egresos"


def _text_schema(names, typed=None) -> T.StructType:
    typed = typed or {}
    return T.StructType([T.StructField(n, typed.get(n, T.StringType()), True) for n in names])


# Exports as delivered in Parquet: ids are numbers, everything else text.
RAW_TICKETS = _text_schema(TICKET_COLUMNS, {"id": T.LongType()})
RAW_LINES = _text_schema(LINE_COLUMNS, {"id": T.LongType()})
TALLIES = T.StructType(
    [
        T.StructField("seccion", T.StringType(), True),
        T.StructField("item", T.StringType(), True),
        T.StructField("cantidad", T.DoubleType(), True),
        T.StructField("n_transacciones", T.LongType(), True),
        T.StructField("total", MONEY, True),
    ]
)
EXPENSES = T.StructType([T.StructField("item", T.StringType(), True), T.StructField("total", MONEY, True)])

# Staging layer.
STAGED_TICKETS = _text_schema(TICKET_COLUMNS, {"id": T.LongType(), "total": MONEY})
STAGED_LINES = _text_schema(LINE_COLUMNS, {"id": T.LongType(), "precio": MONEY})

# Processed layer.
TRANSACTIONS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("fecha", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("day_of_week", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("week", T.IntegerType(), True),
        T.StructField("hora", T.IntegerType(), True),
        T.StructField("franja_horaria", T.StringType(), True),
        T.StructField("tipo_venta", T.StringType(), True),
        T.StructField("metodo_pago_clean", T.StringType(), True),
        T.StructField("total", MONEY, True),
        T.StructField("descuento", MONEY, True),
        T.StructField("iva", MONEY, True),
        T.StructField("propina", MONEY, True),
    ]
)
ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("fecha", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day_of_week", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("hora", T.IntegerType(), True),
        T.StructField("tipo_venta", T.StringType(), True),
        T.StructField("producto", T.StringType(), True),
        T.StructField("seccion", T.StringType(), True),
        T.StructField("precio", MONEY, True),
        T.StructField("descuento", MONEY, True),
        T.StructField("revenue", MONEY, True),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField("producto", T.StringType(), True),
        T.StructField("seccion", T.StringType(), True),
        T.StructField("cantidad", T.LongType(), True),
        T.StructField("ingresos_totales", MONEY_SUM, True),
        T.StructField("precio_promedio", T.DoubleType(), True),
        T.StructField("n_transacciones", T.LongType(), True),
        T.StructField("menu_mix_pct", T.DoubleType(), True),
        T.StructField("clasificacion_menu", T.StringType(), True),
    ]
)
DAILY = T.StructType(
    [
        T.StructField("fecha", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day_of_week", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("ingresos", MONEY_SUM, True),
        T.StructField("transacciones", T.LongType(), True),
        T.StructField("ticket_promedio", T.DoubleType(), True),
        T.StructField("descuentos", MONEY_SUM, True),
        T.StructField("propinas", MONEY_SUM, True),
    ]
)
