"""Edge-case rows that the tests add to the smallest dataset. All names, addresses and text are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan

NOW = datetime(2026, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)

# Deliberately messy: quotes, backslashes, line endings, HTML tags and entities, ligatures, full-width letters and emoji.
MESSY_TEXT = (
    ' "Quoted", back\\slash\r\nnext\rline <b>bold</b> &amp;lt;tag&gt; caf\N{LATIN SMALL LETTER E WITH ACUTE} '
    "\N{LATIN SMALL LIGATURE FI}rst \N{FULLWIDTH LATIN SMALL LETTER W}ide\N{NO-BREAK SPACE}space "
    "\N{GRINNING FACE} www\rgone HTTP://kept http://gone.example 12 x3y don't\x0bvertical it's "
)


def days_ago(days: int) -> datetime:
    return NOW - timedelta(days=days)


_ACCOUNT = {
    "contract_type": "annual",
    "account_tier": "gold",
    "created_at": days_ago(900),
}
_CUSTOMER = {"account_id": "a-edge", "signup_date": days_ago(400)}
_SUBSCRIPTION = {
    "plan_name": "pro",
    "monthlyfee": 10.0,
    "start_date": days_ago(30),
    "end_date": NOW,
    "status": "active",
}
_EVENT = {"customer_id": "c-edge", "event_type": "login"}
_TICKET = {
    "issue_type": "bug",
    "priority": "high",
    "resolution_time_hours": 1.0,
    "satisfaction_score": 5.0,
}
_LISTING = {"state": "Edge", "price": 300000.0, "house_size": 1000.0}
_POST = {"user_id": 1, "topic": "Edge", "sentiment": "Neutral"}
_JOB_POSTING = {
    "source": "edge",
    "url": "u",
    "title": "t",
    "is_active": True,
    "scraped_at": NOW,
    "posted_at": NOW,
}
_SKILL = {"kind": "skill", "is_active": True}
_CATEGORY = {"kind": "category", "is_active": True}

EDGE_CASE_ROWS = {
    "crm_accounts": [
        {
            **_ACCOUNT,
            "account_id": "a-edge",
            "company_name": 'Edge "LABS",\nLtd. ',
            "company_size": 1000,
        },
        {
            **_ACCOUNT,
            "account_id": "a-blank",
            "company_name": "",
            "contract_type": "",
            "company_size": 200,
        },
        {"account_id": "a-bare", "company_name": "Bare labs"},
    ],
    "crm_customers": [
        {
            **_CUSTOMER,
            "customer_id": "c-edge",
            "email": "edge@made-up.example",
            "customer_segment": "",
        },
        {
            **_CUSTOMER,
            "customer_id": "c-edge-twin",
            "email": "edge@made-up.example",
            "signup_date": NOW + ONE_MICROSECOND,
        },
        {
            **_CUSTOMER,
            "customer_id": "c-barred",
            "email": "edge@made-up.example",
            "account_id": "a-blank",
        },
        {
            **_CUSTOMER,
            "customer_id": "c-lost",
            "email": "lost@made-up.example",
            "account_id": "a-lost",
        },
        {
            **_CUSTOMER,
            "customer_id": "c-free",
            "email": "free@made-up.example",
            "account_id": "",
        },
        {
            **_CUSTOMER,
            "customer_id": "c-spring",
            "email": "",
            "signup_date": datetime(2025, 3, 9, 2, 30),
        },
        {"customer_id": "c-bare"},
    ],
    "subscriptions": [
        {
            **_SUBSCRIPTION,
            "subscription_id": "s-2",
            "account_id": "a-edge",
            "monthlyfee": inf,
        },
        {
            **_SUBSCRIPTION,
            "subscription_id": "s-1",
            "account_id": "a-edge",
            "monthlyfee": nan,
        },
        {
            **_SUBSCRIPTION,
            "subscription_id": "s-3",
            "account_id": "a-blank",
            "end_date": NOW - ONE_MICROSECOND,
        },
        {"subscription_id": "s-4", "account_id": "a-lost", "status": "active"},
        {**_SUBSCRIPTION, "subscription_id": "s-5"},
    ],
    "usage_events": [
        *[{**_EVENT, "event_id": "e-copied", "event_time": days_ago(30)}] * 400,
        {
            **_EVENT,
            "event_id": "e-just-out",
            "event_time": days_ago(30) - ONE_MICROSECOND,
        },
        {
            **_EVENT,
            "event_id": "e-oldest-in",
            "event_time": days_ago(90),
            "device_type": MESSY_TEXT,
        },
        {**_EVENT, "event_id": "e-future", "event_time": NOW + ONE_MICROSECOND},
        {
            **_EVENT,
            "event_id": "e-half",
            "customer_id": "c-lost",
            "event_time": NOW - timedelta(seconds=5_000_000),
        },
        {**_EVENT, "event_id": "e-timeless", "customer_id": "c-free"},
        {"event_id": "e-bare"},
    ],
    "billing_invoices": [
        *[
            {
                "invoice_id": "i-copied",
                "account_id": "a-lost",
                "invoice_date": NOW,
                "paid": False,
                "days_late": 7,
            }
        ]
        * 3,
        {"invoice_id": "i-timeless", "account_id": "a-edge", "paid": False},
        {"invoice_id": "i-bare"},
    ],
    "support_tickets": [
        {
            **_TICKET,
            "ticket_id": "t-1",
            "customer_id": "c-edge",
            "created_at": days_ago(90),
            "satisfaction_score": nan,
        },
        {
            **_TICKET,
            "ticket_id": "t-2",
            "customer_id": " c-edge ",
            "created_at": days_ago(200),
        },
        {**_TICKET, "ticket_id": "t-3", "customer_id": "c-nobody"},
        {**_TICKET, "ticket_id": "t-4", "customer_id": " ", "created_at": NOW},
        {"ticket_id": "t-bare"},
    ],
    "property_listings": [
        {
            **_LISTING,
            "listing_id": -1,
            "price": nan,
            "bed": inf,
            "bath": nan,
            "zip_code": "",
            "city": "",
        },
        {
            **_LISTING,
            "listing_id": -2,
            "price": -inf,
            "zip_code": "1.0.0",
            "prev_sold_date": "2023-02-29",
        },
        {
            **_LISTING,
            "listing_id": -3,
            "brokered_by": 1e19,
            "bed": 2.5,
            "prev_sold_date": "2024-02-29",
        },
        {
            **_LISTING,
            "listing_id": -4,
            "acre_lot": 1e-9,
            "bath": 12345.678,
            "prev_sold_date": "2024-02-28\n",
        },
        {
            **_LISTING,
            "listing_id": -5,
            "acre_lot": -1.0,
            "city": MESSY_TEXT,
            "prev_sold_date": "0000-01-01",
        },
        {
            **_LISTING,
            "listing_id": -6,
            "price": -5.0,
            "state": "edge ",
            "zip_code": "123456.0",
        },
        {"listing_id": -7},
    ],
    "news_articles": [
        {
            "article_id": -1,
            "url": "x://NALWAVE.example/sections/Arts/1?a=/b",
            "tags": "['']",
            "text": MESSY_TEXT,
        },
        {
            "article_id": -2,
            "url": "https://velquill.example",
            "tags": "['open",
            "title": MESSY_TEXT,
            "published": "",
        },
        {
            "article_id": -3,
            "url": "http://a.example\n",
            "tags": '["it\'s", "b"]',
            "title": "12) .." + "x?" * 200,
        },
        {
            "article_id": -4,
            "url": "http://" + "a." * 5000 + "example.:80/tech/",
            "tags": "[]",
            "title": "\N{EM SPACE}",
        },
        {
            "article_id": -5,
            "url": "ftp://1.2.3.4",
            "tags": "",
            "text": "x" * 398 + " \t y",
            "published": "2025-13-01T",
        },
        {"article_id": -6},
    ],
    "tweets": [
        {**_POST, "tweet_id": -1, "text": MESSY_TEXT},
        {**_POST, "tweet_id": -2, "text": "No Risk,\N{NO-BREAK SPACE} GUARANTEED"},
        {
            **_POST,
            "tweet_id": -3,
            "text": " no risk, guaranteed\n",
            "sentiment": "Positive",
        },
        {**_POST, "tweet_id": -4, "text": "\N{IDEOGRAPHIC SPACE}"},
        {**_POST, "tweet_id": -5, "text": "", "sentiment": "neutral"},
        {**_POST, "tweet_id": -6, "text": "long " * 201, "sentiment": None},
        {"tweet_id": -7},
    ],
    "job_postings": [
        {
            **_JOB_POSTING,
            "sighting_id": -1,
            "external_id": "1",
            "title": "Sr/Lead ML-DevOps (ON-SITE, onsite); html mid2",
            "description": "Zed++ and ZED, zed zed zed; a.zed .zed\N{GRINNING FACE}zed cloud. Zed#, zed/x zeds",
            "company": {"name": " Edge,  Inc. ", "employees": 5000},
            "job_location": "Hybrid, a, b ",
            "salary_min": Decimal("0.01"),
            "scrape_run_id": -1,
        },
        {
            **_JOB_POSTING,
            "sighting_id": -2,
            "external_id": "1",
            "company": {"name": "EDGE inc", "website": "w"},
        },
        *[
            {
                **_JOB_POSTING,
                "sighting_id": -3,
                "description": "zed",
                "company": {"name": "?!"},
                "job_location": ",",
            }
        ]
        * 2,
        {
            **_JOB_POSTING,
            "sighting_id": -4,
            "external_id": "-3",
            "description": "zed",
            "posted_at": None,
        },
    ],
    "skill_taxonomy": [
        {
            **_SKILL,
            "node_id": -1,
            "node_name": "Zed",
            "parent_id": -10,
            "aliases": [" ZED cloud ", "", None, "zed"],
        },
        {
            **_SKILL,
            "node_id": -2,
            "node_name": "Zed++",
            "parent_id": -50,
            "aliases": ["zed zed", ".zed"],
        },
        {
            **_SKILL,
            "node_id": -3,
            "node_name": "zeds",
            "parent_id": 999_999,
            "is_active": False,
        },
        {**_CATEGORY, "node_id": -50, "node_name": "Its own parent", "parent_id": -50},
        *(
            {**_CATEGORY, "node_id": -n, "node_name": f"Level {n}", "parent_id": -n - 1}
            for n in range(10, 30)
        ),
    ],
    "documents": [
        {"doc_id": -1, "text": MESSY_TEXT * 12},
        {"doc_id": -2, "text": "\N{GRINNING FACE}" * 1401},
        {"doc_id": -3, "text": " \N{NO-BREAK SPACE}\n"},
        {"doc_id": -4, "text": ""},
        {"doc_id": -5},
    ],
    "embeddings": [
        {"vec_id": -1, "embedding": [0.0] * 64, "label": 77},
        {"vec_id": -2, "embedding": [0.0] * 64},
        {"vec_id": -3, "embedding": [0.0] * 63, "label": 78},
        {"vec_id": -4, "embedding": [0.0] * 63 + [nan], "label": 0},
        {"vec_id": -5, "embedding": [0.0] * 63 + [None], "label": 0},
        {"vec_id": -6, "label": 0},
    ],
    "benchmark": [{"item_id": -1, "text": "?"}, {"item_id": -2}],
    "pages": [
        {"page_id": -1, "url": "http://made-up.example"},
        {"page_id": -2, "html": "<h1>No address</h1>"},
    ],
    "lexicon": [],
}
