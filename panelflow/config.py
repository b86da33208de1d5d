"""Default configuration of the regional income-flow job.

These codes and names must match the source data and the model that consumes the output,
so they are stated here as plain values.
"""

# Indicator codes of the weights.
POPULATION = "SP.POP.TOTL"
GDP = "NY.GDP.MKTP.CD"

# Long item name of compensation of employees in the balance-of-payments export.
COMPENSATION_ITEM = "Compensation of employees"
# Sides of a balance-of-payments series code: debit is paid, credit is received.
SIDE_PAID = "DB_T"
SIDE_REC = "CD_T"
BOP_CURRENCY = "USD"
BOP_FREQ = "A"

# The four cross-border flows: name -> (paid indicator, received indicator).
# Compensation comes from the balance-of-payments export, the others from indicator downloads.
INDICATOR_FLOWS = {
    "pi": ("BM.GSR.FCTY.CD", "BX.GSR.FCTY.CD"),
    "rem": ("BM.TRF.PWKR.CD.DT", "BX.TRF.PWKR.CD.DT"),
    "aid": ("DC.ODA.TOTL.CD", "DT.ODA.ODAT.CD"),
}
BOP_FLOWS = {"comp": COMPENSATION_ITEM}
# Items of the export that add up to the same flow as an indicator pair.
EXPORT_ITEMS = {
    "pi": (COMPENSATION_ITEM, "Investment income"),
    "rem": (COMPENSATION_ITEM, "Personal transfers"),
}
FLOWS = ("comp", "pi", "rem", "aid")

# Output sheets in workbook order: name -> (kind, flow or (minuend, subtrahend), side).
SHEETS = ("RemPaid", "RemRec", "InvPaid", "InvRec", "AidPaid", "AidRec")

# Indicators whose axes decide which years can run.
RUN_INDICATORS = (POPULATION, GDP) + tuple(c for pair in INDICATOR_FLOWS.values() for c in pair)

# Years and mapping versions suggested to users of the job.
SUGGESTED_YEARS = (2004, 2007, 2011, 2014, 2017, 2019, 2023)
SUGGESTED_VERSIONS = ("v9a", "v10a", "v11c", "v12")

# Money is published in millions.
MILLION = 1_000_000.0
