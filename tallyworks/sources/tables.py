"""Schemas, schema validation and loading for the jobs' input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyworks.functions.columns import all_of, quoted

SCHEMAS = {
    "invoice_lines": """
        invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz,
        unit_price double, customer_id bigint, country string""",
    "web_sessions": """
        full_visitor_id string, visit_id bigint, visit_number int, visit_date string,
        totals struct<pageviews: bigint, transactions: bigint, transaction_revenue: bigint>,
        traffic_source struct<referrer: string, medium: string>,
        experiment struct<arm: string, landing_page: string>,
        hits array<struct<hit_number: int, hit_type: string, page: struct<page_path: string>>>""",
    "subscribers": """
        account_id string, gender string, senior_citizen int, partner string, dependents string, tenure int,
        phone_service string, multiple_lines string, internet_service string, online_security string,
        online_backup string, device_protection string, tech_support string, streaming_tv string,
        streaming_movies string, contract string, paperless_billing string, payment_method string,
        monthly_charges double, total_charges string, churn string""",
    "card_transactions": f"""
        txn_id bigint, elapsed_s double, {", ".join(f"v{number} double" for number in range(1, 29))},
        amount double, is_fraud int""",
    "loan_applications": """
        sk_id_curr bigint, defaulted int, application_date date, name_contract_type string, name_income_type string,
        name_education_type string, occupation_type string, cnt_children int, amt_income_total double,
        amt_credit double, amt_annuity double, amt_goods_price double, days_birth int, days_employed int,
        own_car_age double, flag_mobil int, region_rating int, ext_source_1 double, ext_source_2 double,
        ext_source_3 double""",
    "loan_performance": """
        loan_id string, sk_id_curr bigint, reporting_month date, current_upb double, delinquency_status double,
        zero_balance_code string""",
    "stock_history": "symbol string, trade_date date, adjusted double, volume bigint",
    "station_entries": "station_id bigint, station_name string, entry_date date, day_type string, rides int",
    "station_weather": """
        station_id bigint, weather_date date, temperature double, precipitation double, wind double, humidity int,
        conditions string""",
    "case_reports": """
        report_id bigint, country string, province string, lat double, population bigint, report_date string,
        cases bigint, deaths bigint, recovered bigint, received_at timestamp_ntz""",
    "area_indicators": """
        ind_id bigint, area_code string, area_type string, data_year int, quintile string, numerator double,
        rate double, lowci double, upci double, interpret string, type_id string, suppression string,
        suppress_less_than int, file_name string""",
    "qc_log": "file_name string, line_no bigint, raw_line string",
    "homes": """
        home_id bigint, neighborhood string, lon double, lat double, bldg_type string, lot_frontage double,
        lot_area int, overall_qual int, overall_cond int, year_built int, gr_liv_area int, first_flr_sf int,
        total_bsmt_sf int, garage_cars int, garage_area int, exter_qual string, kitchen_qual string, pool_qc string,
        central_air string, utilities string, amenities string, sale_price double""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Types that writers often use interchangeably and that can be cast to the expected type.
_COMPATIBLE_TYPE_GROUPS = (
    IntegralType,
    FractionalType,
    (TimestampType, TimestampNTZType),
)


class SchemaMismatchError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def _fits(actual_type: DataType, expected_type: DataType) -> bool:
    same_group = any(
        isinstance(actual_type, group) and isinstance(expected_type, group)
        for group in _COMPATIBLE_TYPE_GROUPS
    )
    return same_group or actual_type.simpleString() == expected_type.simpleString()


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Validate ``df`` against ``schema``, then select and cast its columns, replacing NaN with null in doubles."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, select_exprs = [], []
    for field in StructType.fromDDL(schema):
        name = quoted(field.name)
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _fits(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {expected_type}"
            )
        cast_expr = f"CAST({name} AS {expected_type})"
        select_exprs.append(
            f"nanvl({cast_expr}, NULL) AS {name}"
            if expected_type == "double"
            else f"{cast_expr} AS {name}"
        )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.selectExpr(*select_exprs)


def load(
    spark: SparkSession, data_dir: str, name: str, positive: Sequence[str] = ()
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, and enforce the table's schema.

    Only rows whose ``positive`` columns are greater than 0 are read. Spark cannot push this predicate down through
    the NaN-to-null conversion on doubles, so it is also applied directly to the scan.
    """
    predicate = all_of(F.col(column) > 0 for column in positive)
    return conform(
        spark.read.parquet(f"{data_dir}/{name}.parquet").filter(predicate),
        SCHEMAS[name],
    ).filter(predicate)
