"""Generate a small synthetic warehouse with edge cases and data quality issues.

Values come from low-cardinality sets, producing duplicate keys, tied timestamps and timestamps
exactly on the jobs' thresholds. The data is skewed toward one visitor and one session, and
nullable columns contain occasional nulls.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from clickloom.operators.reviews import QUESTIONS, TAG_DIMENSIONS
from clickloom.sources.schemas import SLOT_FLAGS

DAYS = [
    date.fromisoformat(day)
    for day in (
        "2019-12-28 2019-12-29 2019-12-30 2020-02-26 2020-02-29 2020-03-08 2020-03-09 "
        "2020-10-05 2020-10-06 2020-10-07 2020-10-13 2020-10-14 2020-10-21 2020-10-22"
    ).split()
]
SECONDS = [0, 0, 1, 60, 61, 1799, 1800, 1801, 3600, 3601, 32400, 85000, 86399]
PRODUCTS = [
    "100001",
    "100001",
    "100002",
    "100003",
    "100004",
    "100005",
    "10000",
    "",
    "1,1",
    "é",
]
SKUS = ["a", "a", "b", "c", "d", "e"]
TEMPLATES = ["nav_search", "user_search", "prod_page"] * 3 + ["home", "cart"]
TERMS = ["tents", "tents", "deals", "Tents", "", "café"]
TYPED_TERMS = ["tents", " TENTS\t", "red  tents", "red tents", " ", "CAFÉ", "⛺"]
PRICES = [
    Decimal(price) for price in "10.99 10.90 5.93 4.83 3.73 20.00 0.00 -1.49".split()
]
TAGS = [
    "SkuAvailabilityHoldout",
    "SkuAvailabilityTest ",
    "NudgeTest",
    "NudgeControl",
    "Test",
    "",
]
CLICKS = [
    "pdp_add to cart",
    "pdp-add to cart:bar",
    "PDP_Add To Cart",
    "pdp_size chart",
    "menu",
]


def date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


class MessyDataGenerator(random.Random):
    """Builds the rows of every input table from a seed."""

    def tables(self) -> dict[str, list[dict]]:
        pageviews = [
            view
            for session_index in range(260)
            for view in self.session_views(session_index)
        ]
        searches = [
            self.search(view) for view in pageviews * 2 if view["search_page_num"]
        ]
        searches = self.sample(searches, len(searches) * 3 // 4)
        tables = {
            "session_pageview": pageviews,
            "session_search": searches,
            "session_customer": self.session_versions(pageviews),
            "hit_data": [self.hit(hit_id) for hit_id in range(900)],
            "checkout_lines": [self.checkout_line() for _ in range(500)],
            "result_diffs": [
                self.result_diff(search) for search in self.sample(searches, 40)
            ],
            "sku_price": [self.price() for _ in range(90)],
            "sku_review": [self.review() for _ in range(200)],
            "review_answers": [self.answer() for _ in range(1500)],
            "registrations": [self.registration() for _ in range(200)],
        }
        for rows in tables.values():
            rows += self.choices(rows, k=len(rows) // 8)
            self.shuffle(rows)
        courses = [self.course(number) for number in range(24)]
        return {**tables, "course_sessions": courses, "fiscal_calendar": calendar()}

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def visitor(self):
        return self.maybe(7 if self.random() < 0.33 else self.randrange(-2, 30))

    def moment(self, day=None) -> datetime:
        midnight = datetime.combine(day or self.choice(DAYS), datetime.min.time())
        return midnight + timedelta(seconds=self.choice(SECONDS))

    def product_list(self):
        entries = [f";{product}" for product in PRODUCTS] + [
            "",
            "100002",
            ";100003;;",
            " ;100001",
        ]
        candidates = entries[:6] if self.random() < 0.5 else entries
        return self.maybe(
            ",".join(self.choices(candidates, k=self.choice([0, 1, 3, 7, 33])))
        )

    def session_views(self, session_index: int) -> list[dict]:
        visitor_key = self.visitor()
        start_date = self.choice(DAYS)
        views = []
        session_key = 5 if self.random() < 0.3 else session_index
        page_num = self.choice([0, 0, 0, 0, 4093, -2])
        previous_page = (None, None)
        for event_time in sorted(
            self.moment(start_date) for _ in range(self.randint(1, 9))
        ):
            event_time += timedelta(days=self.random() < 0.05)
            page_num += self.choice([1, 1, 1, 1, 0, 2])
            template = self.choice(TEMPLATES)
            is_search = template.endswith("search")
            product = self.choice(PRODUCTS)
            if is_search:
                prefix = self.choice([template] * 6 + ["nav-search", "Nav_Search"])
                page_name = f"{prefix}:results:{self.choice(TERMS)}".rstrip(":")
            else:
                page_name = f"{self.choice([template] * 4 + ['alias'])}:{product}"
            page_name_key = sum(page_name.encode()) % 23
            views.append(
                {
                    "session_key": session_key,
                    "visitor_key": visitor_key,
                    "clickstream_visit_page_num": page_num,
                    "page_name": self.maybe(page_name),
                    "page_name_key": self.maybe(page_name_key),
                    "page_template": self.maybe(template),
                    "page_url": self.pick(["/a", "/a", '/"b"\n\\', ""]),
                    "previous_page_name": self.maybe(previous_page[0]),
                    "previous_page_name_key": self.maybe(previous_page[1]),
                    "search_page_num": self.pick([1, 1, 1, 2]) if is_search else None,
                    "product": None if is_search else self.maybe(product),
                    "product_list": self.product_list() if is_search else None,
                    "session_start_date_key": date_key(start_date),
                    "session_pageview_date_key": date_key(event_time),
                    "session_pageview_date": event_time.date(),
                    "session_pageview_datetime": event_time,
                    "load_date": self.load_date(event_time.date()),
                }
            )
            previous_page = (page_name, page_name_key)
        if self.random() < 0.2:
            views.append({**views[0], "load_date": self.load_date(start_date)})
        return views

    def load_date(self, event_date: date) -> date:
        return event_date + timedelta(days=self.choice([1, 1, 1, 0, -1, 70]))

    def search(self, view: dict) -> dict:
        shared_columns = (
            "session_key visitor_key clickstream_visit_page_num page_name page_name_key"
        )
        shared_columns += " page_template page_url search_page_num"
        term = (view["page_name"] or "").partition("results:")[2]
        return {
            **{column: view[column] for column in shared_columns.split()},
            "session_search_date_key": view["session_pageview_date_key"],
            "session_search_date": view["session_pageview_date"],
            "navigation_search_term": self.pick([term] * 9 + ["other"]),
            "user_search_term": self.pick(TYPED_TERMS),
            "navigation_category_type": self.pick(["cat"] * 5 + ["query", "brand"]),
            "search_refinement_type": self.pick([""] * 6 + [" ", "deals"]),
            "search_sort_type": self.pick(["default"] * 6 + ["Default"]),
            "device_type": self.pick(["mobile", "desktop"]),
            "breadcrumb": self.pick(["camp", "hike"]),
            "user_search_results_returned_count": self.pick([9, 9, 9, 40, 0, -1]),
            "load_date": self.load_date(view["session_pageview_date"]),
        }

    def session_versions(self, pageviews: list[dict]) -> list[dict]:
        versions = {}
        for view in self.sample(pageviews, 330):
            session_start = datetime.strptime(
                str(view["session_start_date_key"]), "%Y%m%d"
            )
            session_key = view["session_key"]
            load_time = session_start + timedelta(days=self.choice([0, 1, 8]))
            versions[session_key, load_time] = {
                "session_key": session_key,
                "visitor_key": view["visitor_key"],
                "customer_key": self.randrange(45) if self.random() < 0.15 else None,
                "session_start_date_key": date_key(session_start),
                "session_start_date": session_start.date(),
                "exit_page_key": view["page_name_key"],
                "session_bot_flag": self.pick(
                    [0] if session_key == 5 else [0, 0, 0, 0, 0, 1, 2]
                ),
                "load_datetime": load_time,
            }
        return list(versions.values())

    def hit(self, hit_id: int) -> dict:
        visitor_key = self.visitor()
        event_time = self.moment()
        is_click = self.random() < 0.5
        in_test_arm = (
            self.random() < 0.5 if visitor_key in (None, 3, 4) else visitor_key % 2
        )
        arm = "SkuAvailabilityTest" if in_test_arm else "SkuAvailabilityControl"
        return {
            "hit_id": hit_id,
            "visitor_id": self.pick([f"id-{visitor_key}"] * 5 + ["", "É "]),
            "visitor_key": visitor_key,
            "date_time": event_time,
            "date_key": date_key(event_time),
            "post_evar43": self.pick([arm] * 12 + TAGS + ["NudgeTest\n"]),
            "exclude_hit": self.pick([0, 0, 0, 0, -1, 1]),
            "hit_source": self.pick([1, 1, 1, 1, 6, 5, 9]),
            "link_click_name": self.choice(CLICKS[:2] + CLICKS) if is_click else None,
            "product_list": self.pick([f";{product}" for product in PRODUCTS] + [""]),
        }

    def checkout_line(self) -> dict:
        order_time = self.moment()
        return {
            "session_key": self.randrange(150),
            "visitor_key": self.visitor(),
            "order_id": None if self.random() < 0.2 else self.randrange(120),
            "order_date_key": date_key(order_time),
            "order_datetime": order_time,
            "product": self.pick(PRODUCTS[:-1]),
            "sku": self.pick([*SKUS, "unknown"]),
            "enterprise_demand_net_amt": self.pick(PRICES),
            "customer_demand_cogs_amt": self.pick(PRICES),
            "customer_demand_line_qty": self.pick([1, 1, 2, 0, -1, 24]),
        }

    def result_diff(self, search: dict) -> dict:
        shared_columns = (
            "session_search_date",
            "page_url",
            "page_template",
            "breadcrumb",
        )
        return {
            **{column: search[column] for column in shared_columns},
            "search_term": search["navigation_search_term"],
            "search_results_count": search["user_search_results_returned_count"],
            "same_top_rows_flag": self.pick([0, 0, 1]),
            **{flag: self.pick([1, 1, 1, 0]) for flag in SLOT_FLAGS},
        }

    def price(self) -> dict:
        start = self.moment()
        duration = timedelta(
            days=self.choice([-1, 0, 1, 1, 7, 90]), seconds=self.choice([0, -1, -2])
        )
        return {
            "sku": self.choice(SKUS),
            "product": self.pick(PRODUCTS[:5] + [""]),
            "sku_status_desc": self.pick(["Active", "Seasonal"]),
            "current_corp_price": self.pick(PRICES + [Decimal("50.00")]),
            "eff_start_datetime": start,
            "eff_end_datetime": self.pick(
                [start + duration, start + duration, self.moment()]
            ),
        }

    def review(self) -> dict:
        texts = ["Great fun 🙂", 'Not "worth" it,\nsadly', "", " ", "Straße"]
        return {
            "sku_review_id": self.randrange(90),
            "product": self.pick([f"course-{number}" for number in range(14)]),
            "sku": self.pick([str(number) for number in range(27)]),
            "review_title": self.pick(texts),
            "review_text": self.pick(texts),
            "review_pre_class_additional_info_text": self.pick(texts),
            "review_class_change_suggestion_text": self.pick(texts),
            "review_rating_nbr": self.pick([1, 2, 3, 4, 5]),
            "product_recommended_flag": self.pick([1, 1, 0, -1]),
            "review_class_instructor_feedback_text": self.pick(texts),
            "review_deep_linked_url": self.pick(["/r", ""]),
            "moderation_status_desc": self.pick(
                ["APPROVED"] * 6 + ["approved", "PENDING"]
            ),
        }

    def answer(self) -> dict:
        row = {"sku_review_id": self.randrange(10, 95), "sku": self.pick(["1", "2"])}
        if self.random() < 0.35:
            dimension = self.pick([*TAG_DIMENSIONS.values(), "pros"])
            tag = self.pick(["fun", "Fun ", "clear; calm", "", " ", "CAFÉ"])
            return {**row, "sku_review_tag_dimension_id": dimension, "tag_text": tag}
        return {
            **row,
            "feature_id": self.pick(
                [*(question.feature_id for question in QUESTIONS.values()), "Fit"]
            ),
            "rating": self.pick([1, 2, 3, 4, 5]),
            "rating_range": self.pick([5, 7, 10]),
            "low_range_desc": self.pick(["Easy", "Basic", "", None]),
            "high_range_desc": self.pick(["Hard", "expert", "Élite"]),
        }

    def course(self, number: int) -> dict:
        start = self.pick(
            [self.moment()] * 4 + [datetime(2019, 1, 1), datetime(2018, 12, 31, 23)]
        )
        return {
            "sku": str(number),
            "sku_name": self.maybe(f"Session {number}"),
            "product_name": self.pick(["Knots", "Maps"]),
            "start_date_key": start and date_key(start),
            "start_datetime": start,
            "statusid": self.pick([1, 1, 1, 2, 4]),
            "program_name": self.pick(["Climb", "Climb", "Paddle", None]),
            "storenbr": self.pick([11, 12]),
            "sponsor_store_name": self.pick([None, None, "Harbour", ""]),
            "market_name": self.pick(["North", "South", None]),
            "marketsizeid": self.pick([1, 2, 3, 4, 5]),
        }

    def registration(self) -> dict:
        return {
            "registrationid": self.randrange(150),
            "coursesessionid": self.pick([str(number) for number in range(2, 27)]),
            "seatstatusid": self.pick([1, 1, 2]),
            "transaction_statusid": self.pick([1, 1, 2]),
        }


def calendar() -> list[dict]:
    """Build calendar rows for two 52-week fiscal years starting on Sunday, omitting the leap day."""
    days = (
        (offset, date(2018, 12, 30) + timedelta(days=offset)) for offset in range(728)
    )
    return [
        {
            "date_key": date_key(day),
            "fiscal_year": 2019 + offset // 364,
            "fiscal_month": min(offset % 364 // 30, 11) + 1,
            "fiscal_week": offset % 364 // 7 + 1,
        }
        for offset, day in days
        if day != date(2020, 2, 29)
    ]
