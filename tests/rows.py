"""Synthetic row factories. Defaults pass every filter, so tests can override one field at a time."""

import zlib
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.messy_data import date_key

TEST_DAY = date(2020, 10, 10)
WINTER_DAY = date(2020, 1, 7)


def at(time_of_day: str, day: date = TEST_DAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def page_key(name: str | None) -> int | None:
    return name and zlib.crc32(name.encode())


def pageview(time: datetime, name: str = "home", number: int = 1, **changes) -> dict:
    return {
        "session_key": 1,
        "visitor_key": 1,
        "clickstream_visit_page_num": number,
        "page_name": name,
        "page_name_key": page_key(name),
        "page_template": "home",
        "session_start_date_key": date_key(time),
        "session_pageview_date_key": date_key(time),
        "session_pageview_date": time.date(),
        "session_pageview_datetime": time,
        "load_date": time.date() + timedelta(days=1),
        **changes,
    }


def results_page(
    time: datetime,
    product_list: str | None = ";100001",
    name: str = "nav_search:results:tents",
    **changes,
) -> dict:
    defaults = {
        "page_template": "nav_search",
        "search_page_num": 1,
        "page_url": "/browse",
    }
    return pageview(time, name, product_list=product_list, **defaults | changes)


def product_view(
    time: datetime,
    product: str = "100001",
    after: str = "nav_search:results:tents",
    **changes,
) -> dict:
    referrer = {"previous_page_name": after, "previous_page_name_key": page_key(after)}
    name = f"product:{product}"
    return pageview(
        time, name, page_template="prod_page", product=product, **referrer | changes
    )


def search(page: dict, **changes) -> dict:
    """Build the search row that matches the given ``results_page`` row."""
    shared_columns = (
        "session_key visitor_key clickstream_visit_page_num page_name page_name_key"
    )
    shared_columns += " page_template page_url search_page_num load_date"
    return {
        **{column: page[column] for column in shared_columns.split()},
        "session_search_date_key": page["session_pageview_date_key"],
        "session_search_date": page["session_pageview_date"],
        "navigation_search_term": page["page_name"].split(":")[2],
        "navigation_category_type": "cat",
        "search_refinement_type": "",
        "search_sort_type": "default",
        "device_type": "desktop",
        "breadcrumb": "camp",
        "user_search_results_returned_count": 10,
        **changes,
    }


def session(key: int = 1, day: date = TEST_DAY, **changes) -> dict:
    return {
        "session_key": key,
        "visitor_key": 1,
        "session_start_date_key": date_key(day),
        "session_start_date": day,
        "session_bot_flag": 0,
        "load_datetime": at("23:00", day),
        **changes,
    }


def hit(time: datetime, tag: str | None = "SkuAvailabilityControl", **changes) -> dict:
    row = {
        "visitor_key": 1,
        "date_time": time,
        "date_key": date_key(time),
        "post_evar43": tag,
        "exclude_hit": 0,
        "hit_source": 1,
        **changes,
    }
    return {"hit_id": zlib.crc32(repr(row).encode()), **row}


def cart_click(time: datetime, product: str = "100001", **changes) -> dict:
    return hit(
        time,
        None,
        link_click_name="pdp_add to cart",
        product_list=f";{product}",
        **changes,
    )


def order_line(
    time: datetime, amount: str = "10.00", product: str = "100001", **changes
) -> dict:
    return {
        "session_key": 1,
        "visitor_key": 1,
        "order_id": 1,
        "order_date_key": date_key(time),
        "order_datetime": time,
        "product": product,
        "sku": "a",
        "enterprise_demand_net_amt": Decimal(amount),
        "customer_demand_cogs_amt": Decimal("1.00"),
        "customer_demand_line_qty": 1,
        **changes,
    }


def price(
    amount: str | None = "10.00",
    start: datetime = datetime(2019, 1, 1),
    end: datetime | None = datetime(2099, 12, 31),
    **changes,
) -> dict:
    return {
        "sku": "a",
        "product": "100001",
        "sku_status_desc": "Active",
        "current_corp_price": amount and Decimal(amount),
        "eff_start_datetime": start,
        "eff_end_datetime": end,
        **changes,
    }


def review(key: int = 1, **changes) -> dict:
    return {
        "sku_review_id": key,
        "sku": "s",
        "moderation_status_desc": "APPROVED",
        **changes,
    }


def course(sku: str = "s", **changes) -> dict:
    return {
        "sku": sku,
        "start_datetime": datetime(2019, 6, 1),
        "statusid": 1,
        **changes,
    }
