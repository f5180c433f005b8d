"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema keeps the plan stable (no inference pass over
the files), lets Parquet prune columns and nested fields, and pushes filters
into the scan.  Every input lives at ``<root>/<name>.parquet``; ``root`` may be
any Hadoop-compatible path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import LISTING_METRICS

_TRAFFIC_SOURCE = (
    "struct<manual_campaign_id:string,manual_campaign_name:string,manual_source:string,"
    "manual_medium:string,manual_content:string>"
)

_METRIC_COLUMNS = ", ".join(f"{m} bigint" for m in LISTING_METRICS)

SCHEMAS: dict[str, str] = {
    "ad_insights": (
        "table_suffix string, account_id string, account_name string, campaign_id string, "
        "campaign_name string, adset_id string, adset_name string, ad_id string, ad_name string, "
        "date_start date, spend double, impressions bigint, clicks bigint, reach bigint, "
        "unique_clicks bigint, cpc double, cpm double, ctr double, extracted_at timestamp"
    ),
    "google_ad_stats": (
        "customer_id bigint, segments_date date, campaign_id bigint, campaign_name string, "
        "ad_group_name string, ad_group_ad_ad_name string, metrics_cost_micros bigint, "
        "metrics_impressions bigint, metrics_clicks bigint, metrics_average_cpc double, "
        "metrics_ctr double"
    ),
    "web_events": (
        "dataset_name string, table_name string, event_date string, event_timestamp timestamp, "
        f"event_name string, user_pseudo_id string, collected_traffic_source {_TRAFFIC_SOURCE}, "
        "landed_at timestamp"
    ),
    "event_reports": (
        "property_id string, streamName string, eventName string, startDate date, "
        "eventCount bigint, sessions bigint, totalUsers bigint, activeUsers bigint, "
        "eventCountPerUser double"
    ),
    "board_snapshots": (
        "id string, name string, updated_at timestamp, extracted_at timestamp, column_values string"
    ),
    "board_pages": (
        "data struct<boards:array<struct<items_page:struct<cursor:string,items:array<struct<"
        "id:string,name:string,group:struct<id:string,title:string>,"
        "column_values:array<struct<id:string,value:string>>>>>>>>, errors array<string>"
    ),
    "cell_receipts": "item_id string, column_id string, http_status int, has_errors boolean",
    "listing_accounts": "accounts array<struct<name:string>>, nextPageToken string",
    "listing_locations": (
        "account_id string, nextPageToken string, locations array<struct<name:string,title:string,"
        "storeCode:string,metadata:struct<hasVoiceOfMerchant:boolean>>>"
    ),
    "listing_responses": (
        "location_id string, fetched_at timestamp, multiDailyMetricTimeSeries array<struct<"
        "dailyMetricTimeSeries:array<struct<dailyMetric:string,timeSeries:struct<datedValues:"
        "array<struct<date:struct<year:int,month:int,day:int>,value:string>>>>>>>"
    ),
    "location_daily": (
        "store_id string, account_id string, location_id string, location_title string, "
        f"store_code string, is_verified boolean, date date, {_METRIC_COLUMNS}, "
        "load_timestamp timestamp"
    ),
    "crm_webhooks": (
        "measurement_id string, event_name string, ga_client_id string, utm_source string, "
        "utm_medium string, utm_campaign string, utm_term string, utm_content string, "
        "campaign_id string, appointment_id string, page_location string, page_referrer string, "
        "fbclid string, session_source string, ad_id string, ad_group_id string, "
        "received_at timestamp"
    ),
}

LOCATION_DAILY_COLUMNS: tuple[str, ...] = (
    "store_id",
    "account_id",
    "location_id",
    "location_title",
    "store_code",
    "is_verified",
    "date",
    *LISTING_METRICS,
    "load_timestamp",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the inputs under one root: ``Tables(spark, root).ad_insights``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
