"""Vocabularies and run parameters shared by the reports.

Everything that the reports treat as configuration lives here: tracked event
names, board attribute ids, board groups, listing metric names, KPI cell ids
and the default run dates.  Jobs take these as arguments so that a deployment
can override any of them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

# Lead and appointment events tagged by the web tag manager, in report column order.
GTM_EVENTS: tuple[str, ...] = (
    "subscribe_survey_meta_gtm",
    "subscribe_form_meta_gtm",
    "subscribe_form_google_gtm",
    "subscribe_survey_google_gtm",
    "subscribe_call_meta_gtm",
    "subscribe_call_google_gtm",
    "subscribe_call_citations_gtm",
    "subscribe_call_website_gtm",
    "subscribe_call_press_gtm",
    "subscribe_call_gbp_gtm",
    "subscribe_call_main_gtm",
    "subscribe_call_seo_gtm",
    "subscribe_fb_messenger_gtm",
    "subscribe_ig_messenger_gtm",
    "subscribe_form_website_gtm",
    "subscribe_chat_website_gtm",
    "subscribe_chat_fbfunnel_gtm",
    "subscribe_chat_googlefunnel_gtm",
    "subscribe_call_youtube_gtm",
    "subscribe_appt_request_gtm",
    "pageview_funnel_gtm",
)

# Lead and appointment events sent by the CRM workflows, in report column order.
GHL_EVENTS: tuple[str, ...] = (
    "subscribe_survey_meta_ghl",
    "subscribe_form_meta_ghl",
    "subscribe_form_google_ghl",
    "subscribe_survey_google_ghl",
    "subscribe_call_meta_ghl",
    "subscribe_call_google_ghl",
    "subscribe_call_citations_ghl",
    "subscribe_call_website_ghl",
    "subscribe_call_press_ghl",
    "subscribe_call_gbp_ghl",
    "subscribe_call_main_ghl",
    "subscribe_call_seo_ghl",
    "subscribe_fb_messenger_ghl",
    "subscribe_ig_messenger_ghl",
    "subscribe_appt_booked_ghl",
    "subscribe_form_website_ghl",
    "subscribe_chat_website_ghl",
    "subscribe_chat_fbfunnel_ghl",
    "subscribe_chat_googlefunnel_ghl",
    "appt_cancelled_ghl",
    "appt_noshow_ghl",
    "appt_show_ghl",
)

# Survey and form leads counted by the lead-and-spend tables.
REPORT_LEADS: tuple[str, ...] = (
    "subscribe_survey_meta_ghl",
    "subscribe_form_meta_ghl",
    "subscribe_form_google_ghl",
    "subscribe_survey_google_ghl",
)

# Leads counted by the board KPIs (a different set from REPORT_LEADS).
KPI_LEADS: tuple[str, ...] = (
    "subscribe_survey_meta_ghl",
    "subscribe_form_meta_ghl",
    "subscribe_chat_fbfunnel_ghl",
)

# Appointment funnel events: booked, shown, no-show, cancelled.
APPOINTMENT_EVENTS: dict[str, str] = {
    "booked": "subscribe_appt_booked_ghl",
    "shown": "appt_show_ghl",
    "no_show": "appt_noshow_ghl",
    "cancelled": "appt_cancelled_ghl",
}

# Board attributes: (column name, attribute id, kind).  Kind "budget" is parsed
# as a whole number (empty is 0, decimals rounded down); "text" is kept as written.
BOARD_ATTRIBUTES: tuple[tuple[str, str, str], ...] = (
    ("cg_id", "text25", "text"),
    ("ga4_property_id", "text_mkrp4a0w", "text"),
    ("gmb_location_id", "text_mkrwm3w0", "text"),
    ("monthly_ad_budget", "numbers", "budget"),
    ("fb_monthly_ad_budget", "dup__of_monthly_ad_budget5", "budget"),
    ("google_monthly_ad_budget", "dup__of_fb_monthly_ad_budget", "budget"),
    ("clinic_owner_name", "text3", "text"),
    ("clinic_owner_email", "text7", "text"),
    ("main_client_phone_number", "phone", "text"),
    ("meta_ad_account_id", "text8", "text"),
    ("google_ad_id", "text42", "text"),
    ("facebook_billing_url", "formula", "text"),
    ("client_status", "status", "text"),
    ("main_client_type", "status_1", "text"),
    ("client_type", "status_124", "text"),
    ("sale_date", "date3", "text"),
    ("welcome_call_date", "date", "text"),
    ("initial_campaign_dates", "timeline", "text"),
    ("fb_mtd_spend", "numbers27", "budget"),
    ("google_mtd_spend", "numbers62", "budget"),
    ("cpl_goal", "numbers2", "budget"),
    ("ars", "people__1", "text"),
)

# The budget history keeps only the client key and the three monthly budgets.
BUDGET_ATTRIBUTES: tuple[str, ...] = (
    "cg_id",
    "monthly_ad_budget",
    "fb_monthly_ad_budget",
    "google_monthly_ad_budget",
)

CLIENT_KEY_ATTRIBUTE = "text25"

# Board groups: active, onboarding and paused items are synced; churned ones never.
INCLUDE_GROUPS: tuple[str, ...] = ("topics", "new_group29179", "group_mkq2a1")
EXCLUDE_GROUPS: tuple[str, ...] = ("group_mkx0c7",)

# Board cells written by the KPI sync: (column id, KPI column).
KPI_CELLS: tuple[tuple[str, str], ...] = (
    ("numbers4", "fb_leads_2_days"),
    ("numeric9", "fb_leads_7_days"),
    ("numeric0", "fb_leads_30_days"),
    ("numbers01", "fb_cpl_7_days"),
    ("numbers49", "fb_cpl_30_days"),
    ("numbers27", "fb_mtd_spend"),
    ("numbers04", "fb_last_month_spend"),
    ("numbers3", "fb_spend_30_days"),
    ("date_mkwars37", "as_of_date"),
)
KPI_COUNT_COLUMNS = ("fb_leads_2_days", "fb_leads_7_days", "fb_leads_30_days")
KPI_DATE_COLUMNS = ("as_of_date",)

# Daily listing metrics, in table column order.
LISTING_METRICS: tuple[str, ...] = (
    "BUSINESS_IMPRESSIONS_DESKTOP_MAPS",
    "BUSINESS_IMPRESSIONS_DESKTOP_SEARCH",
    "BUSINESS_IMPRESSIONS_MOBILE_MAPS",
    "BUSINESS_IMPRESSIONS_MOBILE_SEARCH",
    "BUSINESS_CONVERSATIONS",
    "BUSINESS_DIRECTION_REQUESTS",
    "CALL_CLICKS",
    "WEBSITE_CLICKS",
    "BUSINESS_BOOKINGS",
    "BUSINESS_FOOD_ORDERS",
    "BUSINESS_FOOD_MENU_CLICKS",
)

# Defaults of the attribution reports for missing names.
NO_CAMPAIGN = "(no campaign)"
NO_ADSET = "(no adset)"
NO_AD = "(no ad)"
NO_AD_GROUP = "(no ad group)"
NO_SOURCE = "(no source)"
UNKNOWN_CLIENT = "Unknown"

# Client id used by the measurement payloads when the CRM sends none.
DUMMY_CLIENT_ID = "999999999.1609459200"
CLIENT_ID_PREFIX = "GA1.1."
ENGAGEMENT_TIME_MSEC = "100"
STORE_FALLBACK = "unknown_store"
LOCATION_TITLE_FALLBACK = "Unknown"


@dataclass(frozen=True)
class RunDates:
    """What fixes one reporting run: its dates, by default the present ones, and where its tables are stored.

    ``today`` is the report date (New York calendar), ``load_time`` the load's UTC
    time, ``since`` the first ad day materialised by the Meta spend table, ``as_of`` the KPI
    day (the day before the run), ``months_back`` the trailing months of the
    client mapping and trailing-window reports.  With ``tables``, the folder of a
    reporting refresh, reports read the stored event, mapping and spend tables there
    instead of building them from the raw inputs.
    """

    today: _dt.date = field(default_factory=lambda: _dt.datetime.now(ZoneInfo("America/New_York")).date())
    since: _dt.date = _dt.date(1970, 1, 1)
    months_back: int = 3
    load_time: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    board_id: str = "7000000001"
    tables: str | None = None

    @property
    def as_of(self) -> _dt.date:
        return self.today - _dt.timedelta(days=1)

    @property
    def report_month(self) -> str:
        return self.today.strftime("%Y-%m")

    def report_months(self) -> list[str]:
        """Current month and the ``months_back`` before it, as ``yyyy-MM``."""
        out = []
        y, m = self.today.year, self.today.month
        for back in range(self.months_back, -1, -1):
            mm = m - back
            yy = y
            while mm <= 0:
                mm += 12
                yy -= 1
            out.append(f"{yy:04d}-{mm:02d}")
        return out
