"""Declared schemas of the raw credit tables and of those that follow loans and scores.

Jobs read with these schemas instead of inferring types, so a file whose
column is missing or has changed type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
# Landing times are wall-clock UTC without a zone (Parquet timestamps not adjusted to UTC).
_TS = T.TimestampNTZType()

# The 16 categorical string columns of the application tables, in table order.
CATEGORICAL_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
    "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE",
    "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE",
]


def _struct(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


_APPLICATION_BODY = [
    ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S), ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S),
    ("CNT_CHILDREN", _L), ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D),
    ("AMT_GOODS_PRICE", _D), ("NAME_TYPE_SUITE", _S), ("NAME_INCOME_TYPE", _S),
    ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S), ("NAME_HOUSING_TYPE", _S),
    ("REGION_POPULATION_RELATIVE", _D), ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L),
    ("DAYS_REGISTRATION", _D), ("DAYS_ID_PUBLISH", _L), ("OWN_CAR_AGE", _D),
    ("CNT_FAM_MEMBERS", _D), ("OCCUPATION_TYPE", _S), ("REGION_RATING_CLIENT", _L),
    ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _L),
    ("ORGANIZATION_TYPE", _S), ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D),
    ("FONDKAPREMONT_MODE", _S), ("HOUSETYPE_MODE", _S), ("TOTALAREA_MODE", _D),
    ("WALLSMATERIAL_MODE", _S), ("EMERGENCYSTATE_MODE", _S), ("DAYS_LAST_PHONE_CHANGE", _D),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
]

APPLICATION_TRAIN = _struct([("SK_ID_CURR", _L), ("TARGET", _I)] + _APPLICATION_BODY)
APPLICATION_TEST = _struct([("SK_ID_CURR", _L)] + _APPLICATION_BODY)

PREVIOUS_APPLICATION = _struct([
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S),
    ("NAME_CONTRACT_STATUS", _S), ("AMT_ANNUITY", _D), ("AMT_APPLICATION", _D),
    ("AMT_CREDIT", _D), ("AMT_DOWN_PAYMENT", _D), ("AMT_GOODS_PRICE", _D),
    ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _L),
    ("NAME_CASH_LOAN_PURPOSE", _S), ("DAYS_DECISION", _L), ("CODE_REJECT_REASON", _S),
    ("NAME_CLIENT_TYPE", _S), ("NAME_GOODS_CATEGORY", _S), ("NAME_PORTFOLIO", _S),
    ("CHANNEL_TYPE", _S), ("SELLERPLACE_AREA", _L), ("CNT_PAYMENT", _D),
    ("NAME_YIELD_GROUP", _S), ("PRODUCT_COMBINATION", _S), ("DAYS_FIRST_DUE", _D),
    ("DAYS_TERMINATION", _D), ("NFLAG_INSURED_ON_APPROVAL", _D), ("LOAD_TS", _TS),
])

BUREAU = _struct([
    ("SK_ID_CURR", _L), ("SK_ID_BUREAU", _L), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
    ("DAYS_CREDIT", _L), ("CREDIT_DAY_OVERDUE", _L), ("DAYS_CREDIT_ENDDATE", _D),
    ("DAYS_ENDDATE_FACT", _D), ("AMT_CREDIT_MAX_OVERDUE", _D), ("CNT_CREDIT_PROLONG", _L),
    ("AMT_CREDIT_SUM", _D), ("AMT_CREDIT_SUM_DEBT", _D), ("AMT_CREDIT_SUM_LIMIT", _D),
    ("AMT_CREDIT_SUM_OVERDUE", _D), ("CREDIT_TYPE", _S), ("DAYS_CREDIT_UPDATE", _L),
    ("AMT_ANNUITY", _D), ("LOAD_TS", _TS),
])

RAW_TABLES = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "previous_application": PREVIOUS_APPLICATION,
    "bureau": BUREAU,
}

INSTALLMENTS_PAYMENTS = _struct([
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NUM_INSTALMENT_NUMBER", _L), ("DAYS_INSTALMENT", _L),
    ("DAYS_ENTRY_PAYMENT", _L), ("AMT_INSTALMENT", _D), ("AMT_PAYMENT", _D),
])

SCORED_APPLICATIONS = _struct([("SK_ID_CURR", _L), ("PD", _D), ("LOAD_TS", _TS)])
LOAN_OUTCOMES = _struct([("SK_ID_CURR", _L), ("TARGET", _I), ("LOAD_TS", _TS)])

# Every table that a job can read; the raw layer holds the first four.
ALL_TABLES = RAW_TABLES | {
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "scored_applications": SCORED_APPLICATIONS,
    "loan_outcomes": LOAN_OUTCOMES,
}
