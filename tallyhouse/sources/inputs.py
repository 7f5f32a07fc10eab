"""Raw warehouse inputs: one Parquet file or directory per table, with an explicit schema.

Timestamps are timezone-naive UTC. Amounts are in the row's currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 500 << 30

AMOUNT_COLUMNS = (
    "tot_publisher_revenue",
    "tot_network_revenue",
    "tot_publisher_cpd_revenue",
    "tot_network_cpd_revenue",
    "tot_spend",
)
COUNTER_COLUMNS = (
    "tot_requests",
    "tot_impressions",
    "tot_clicks",
    "tot_view_conversions",
    "tot_click_conversions",
)


def build_columns_ddl(columns: tuple[str, ...], data_type: str) -> str:
    """Build the DDL for several columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


INPUT_SCHEMAS = {
    # The publisher's registry: one row per published dataset.
    "feed_datasets": """
        dataset_serial bigint, feed_name string, revision int, dataset_status string,
        readable_interval string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz,
        date_created timestamp_ntz, record_count bigint, data_size bigint,
        feed_schema struct<schema_name: string, version_no: int, locator: string>,
        data_files array<struct<file_index: int, locator: string, record_count: bigint,
                                data_size: bigint, compression_type: string, digest: string>>""",
    # Rows from every revision of every dataset.
    "feed_rows": """
        dataset_serial bigint, ds_interval string, platform_id bigint,
        publisher_account_nk bigint, ad_unit_nk bigint, advertiser_account_nk bigint,
        line_item_nk bigint, country_code string, currency string, carrier_codes string,
        content_topics string, device_type string, page_url string, requests bigint,
        impressions bigint, clicks bigint, view_conversions bigint, click_conversions bigint,
        publisher_revenue string, spend string""",
    # The master warehouse's hourly fact table, before revenue corrections.
    "hourly_fact": f"""
        row_sid bigint, utc_timestamp timestamp_ntz, utc_date_sid int, utc_hour_sid int,
        platform_timezone string, platform_id bigint, publisher_account_nk bigint,
        ad_unit_nk bigint, advertiser_account_nk bigint, line_item_nk bigint,
        country_code string, currency string, {build_columns_ddl(COUNTER_COLUMNS, "bigint")},
        {build_columns_ddl(AMOUNT_COLUMNS, "decimal(18,6)")}, loaded_at timestamp_ntz""",
    # Late-arriving corrections: replacement amounts for a fact row, not deltas.
    "revenue_patches": f"""
        patch_id bigint, row_sid bigint, adjusted_at timestamp_ntz,
        {build_columns_ddl(AMOUNT_COLUMNS, "decimal(18,6)")}""",
    # Progress flags per hour in the 'master' and 'target' stores.
    "rollup_state": """
        store_name string, rs_utc_hour timestamp_ntz, new_input_data int, has_traffic int,
        has_conv int, needs_rs_run int, republishing_data int""",
    "platform_dim": """
        platform_id bigint, platform_name string, timezone string, currency string,
        launch_date date, epoch bigint""",
    # Every committed version of a line item; epoch is the source's commit counter.
    "line_item_history": """
        history_id bigint, line_item_nk bigint, platform_id bigint, version_no int, epoch bigint,
        advertiser_account_nk bigint, advertiser_timezone string, line_item_name string,
        pricing_model_code string, price decimal(18,6), start_date date, end_date date,
        modified_datetime timestamp_ntz""",
    # Every version of each ad unit's revenue-share deal; null dates are unbounded.
    "ad_unit_deals": """
        deal_id bigint, platform_id bigint, ad_unit_nk bigint, version_no int, deal_type string,
        valid_from date, valid_to date,
        tiers array<struct<min_impressions: bigint, share_bps: int>>""",
    "carrier_dim": """
        carrier_sid bigint, carrier_name string, carrier_codes string,
        created_datetime timestamp_ntz, modified_datetime timestamp_ntz""",
    # Downloaded exchange rate CSV files, one row per line.
    "rate_lines": "file_name string, line_no int, line_text string",
    # Account records as the CRM service returns them.
    "crm_accounts": """
        account_id string, parent_id string, advertiser_account_nk bigint, account_name string,
        is_active boolean,
        billing_address struct<street: string, city: string, postal_code: string, country: string>,
        employees string, annual_revenue string, discount_pct string, created_date string,
        renewal_date string, last_activity string, description string""",
    # The manifest of all warehouse tables: one entry per written version of a partition.
    "partition_status": """
        status_id bigint, table_name string, partition_key string, partition_value string,
        file_path string, is_active int, number_of_files int, file_size bigint, row_count bigint,
        job_name string, created_datetime timestamp_ntz, modified_datetime timestamp_ntz""",
    # Job log files, one row per line.
    "job_logs": "log_name string, line_no bigint, line_text string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream an input table from Parquet files arriving in ``input_dir``.

    A backlog is processed in micro-batches of ``batch_bytes``, so a failure replays only one batch.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(input_dir)
