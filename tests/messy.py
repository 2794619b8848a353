"""Small input tables with dirty data and edge cases that still conform to the schemas.

All names, numbers and corrupted strings are synthetic test data.
"""

import random
from datetime import date, timedelta

from tests.support import utc

NAN, INF = float("nan"), float("inf")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "-",
    ' a,"b"\\ ',
    "two\nlines\r\n",
    "Évra/80:20 & Co.",
    "😀",
    "￮",
    "NULL",
]
ZONES = [
    "East",
    "East",
    "South",
    "South",
    "North 1",
    "West 2",
    "south",
    "East ",
    "East Total",
    "",
    None,
]
DISPOSITIONS = (
    ["Connected", "Missed"] * 4
    + ["Promise To Pay", "Call Back"] * 2
    + ["missed", "Total", "", None]
)
BAD_DATES = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "0000-00-00",
    "1899-12-31",
    "31/31/2025",
    "2025-1-05",
    "2025-01-05\n",
    "2025-01-05 24:00:00",
    "05-Foo-2025",
    "5-Feb-2025",
    "\t2025-01-05",
    "00/01/2025",
    "２０２５-01-05",
]
EDGE_CASE_DATES = [
    "1970-01-01",
    "01-JAN-1970",
    "1900-01-01",
    "9999-12-31",
    "02/03/2025",
    "29-feb-2024",
]
BAD_TIMES = [None, "", "morning", "24:00", "9:30", "12:60", "12:00:60", "12:00\n"]
BAD_NUMBERS = [
    "30-60",
    "#N/A",
    "12.5k",
    "1e3",
    "+1",
    "1.",
    "1234567890123456",
    ",",
    "1\n",
]


def generate_messy_tables(seed):
    """Generate rows for all input tables. A third of the contacts, updates and payments are skewed to one account."""
    rng = random.Random(seed)
    account_ids = [f"LN{i:03d}" for i in range(260)] + ["", " ", "ln001", "LN001 "]
    employee_ids = [f"E{i:02d}" for i in range(30)] + [""]
    return {
        "loan_accounts": [
            _random_account(rng, account_id) for account_id in account_ids
        ],
        "contact_log": _random_contact_log(rng, account_ids[60:], employee_ids),
        "allocations": [
            _random_allocation(rng, account_ids, employee_ids) for _ in range(600)
        ],
        "risk_scrub": [_random_risk_row(rng, account_ids) for _ in range(350)],
        "staff_roster": [_random_employee(rng, employee_ids) for _ in range(60)],
        "delinquency_base": [
            {
                "application_no": _random_key(rng, account_ids),
                "pending_emi_count": rng.choice([0, 1, 2, 3, -1, None]),
            }
            for _ in range(200)
        ],
        "account_updates": [_random_update(rng, account_ids) for _ in range(600)],
        "payments": _random_payments(rng, account_ids[50:]),
        "visit_trial": [_random_trial_assignment(rng, account_ids) for _ in range(400)],
    }


def _inject_noise(rng, value, noise_values, share=0.85):
    return value if rng.random() < share else rng.choice(noise_values)


def _random_key(rng, keys):
    return _inject_noise(
        rng, rng.choice(keys), [None, "unknown", "also unknown", "  "], share=0.93
    )


def _random_account(rng, account_id):
    return {
        "application_no": account_id,
        "nbfc": _inject_noise(
            rng, rng.choice(["Alpha", "alpha", "Beta"]), EDGE_CASE_TEXTS, share=0.7
        ),
        "dpd_bucket": rng.choice([0, 0, 0, 30, 30, 120, -30, None]),
        "opening_pos": _inject_noise(
            rng,
            rng.randrange(9) * 1000.25,
            [None, NAN, INF, -INF, -5.5, 25000000.5],
            0.7,
        ),
        "paid_emi_count": rng.choice([0] * 7 + [1, 2, -1, None]),
        "city": _inject_noise(rng, rng.choice(["Aville", "Btown"]), EDGE_CASE_TEXTS),
        "state_name": rng.choice(["Nord", "Nord", "Sud", "Grand", "Öst", None]),
        "zone_name": rng.choice(ZONES),
        "opening_pos_prev_month": rng.choice([None, NAN, 0.0, 9000.0]),
        "last_payment_date": _inject_noise(rng, _random_day(rng), [None], share=0.6),
        "bounce_status": rng.choice(["Cleared", "Technical", "", None]),
        "category": rng.choice(["Salaried", None]),
        "mob": rng.choice([None, -1, 0, 7, 2**31 - 1]),
        "unnamed_20": rng.choice(EDGE_CASE_TEXTS),
    }


def _random_day(rng):
    return date(2025, 2, 5) + timedelta(
        days=rng.choice([-40, -30, -9, -8, -7, -4, -3, -2, -1, -1, -1, 0, 1, 3])
    )


def _random_date_text(rng):
    date_format = rng.choice(
        [
            "%Y-%m-%d",
            " %Y-%m-%d ",
            "%Y-%m-%d 23:59:59",
            "%d-%b-%Y",
            "%m/%d/%Y",
            "%d/%m/%Y",
        ]
    )
    return _inject_noise(
        rng, _random_day(rng).strftime(date_format), BAD_DATES + EDGE_CASE_DATES
    )


def _random_contact_log(rng, account_ids, employee_ids):
    rows = []
    for contact_id in rng.sample(range(-500, 5000), 1200):
        time = f"{rng.choice([0, 9, 10, 23]):02d}:{rng.choice(['00', '00:00', '00:01', '30', '45:10', '59:59 '])}"
        row = {
            "application_id": _inject_noise(
                rng, _random_key(rng, account_ids), account_ids[:1], share=0.67
            ),
            "customer_name": _inject_noise(
                rng,
                rng.choice(["o'vel ÉNA-ria 2nd", " de  KVI ", "कखa ⓐb"]),
                EDGE_CASE_TEXTS,
            ),
            "contact_date": _random_date_text(rng),
            "contact_time": _inject_noise(rng, time, BAD_TIMES),
            "feedback_type": _inject_noise(
                rng,
                rng.choice(["Call", "Call", "Visit"]),
                ["SMS", "call", "Visit ", None],
            ),
            "disposition": rng.choice(DISPOSITIONS),
            "ptp_date": _inject_noise(rng, _random_date_text(rng), [None]),
            "agent_emp_id": _random_key(rng, employee_ids[:8]),
            "remarks": _inject_noise(
                rng, rng.choice(["will pay", "WILL PAY", "no answer"]), EDGE_CASE_TEXTS
            ),
            "received_at": utc(2025, 2, rng.randrange(1, 8))
            - timedelta(microseconds=rng.choice([0, 1])),
        }
        is_duplicate = rows and rng.random() < 0.05
        rows.append(
            {**(rng.choice(rows) if is_duplicate else row), "contact_id": contact_id}
        )
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def _random_allocation(rng, account_ids, employee_ids):
    return {
        "application_no": _random_key(rng, account_ids),
        "officer_name": _inject_noise(
            rng,
            rng.choice(["Ana", "ana", "Zed", "Élo", "Grand Total"]),
            EDGE_CASE_TEXTS,
        ),
        "officer_mobile": rng.choice(["0001", None]),
        "officer_emp_id": _random_key(rng, employee_ids[:12]),
        "cluster_name": rng.choice(["C-1", "C-2", None]),
        "allocation_logic": rng.choice(
            ["Field ", "Field", "Bucket Allocation", "Officer allocation", None]
        ),
        "allocation_status": rng.choice(
            [
                "Officer allocation",
                "Managers Allocation",
                "officer allocation",
                "Agency",
                None,
            ]
        ),
    }


def _random_risk_row(rng, account_ids):
    codes = [
        "L1",
        "M2",
        "H3",
        "ML H3",
        "H12",
        "h2",
        "High",
        "H1/M2",
        "L٣",
        "Not scored",
        "",
        None,
    ]
    return {
        "loan_acc_no": _random_key(rng, account_ids),
        "prediction": rng.choice(codes),
    }


def _random_employee(rng, employee_ids):
    return {
        "employee_id": _inject_noise(rng, rng.choice(employee_ids), [None]),
        "job_role": rng.choice(
            ["Field Officer", "Area Manager", "Trainee manager", None]
        ),
        "reports_to": rng.choice(["Mia", "Mia Total", "Noor", "", None]),
        "reports_to_id": _inject_noise(rng, rng.choice(employee_ids), [None, "gone"]),
    }


def _random_update(rng, account_ids):
    file_name = (
        f"Account Export {rng.randrange(3, 10):02d}-{rng.choice(['Feb', 'FEB'])}-2025"
    )
    return {
        "file_name": _inject_noise(
            rng,
            file_name,
            ["Export 30-Feb-2025", "final", "", file_name + " ", "x 2025-02-06"],
        ),
        "application_no": _inject_noise(
            rng, _random_key(rng, account_ids[-90:]), account_ids[:1], share=0.67
        ),
        "nbfc": rng.choice(["Gamma", "", None, None]),
        "dpd_bucket": _inject_noise(
            rng, rng.choice(["30", "60.0", " 0 ", "007", "", None]), BAD_NUMBERS, 0.95
        ),
        "opening_pos": _inject_noise(
            rng, rng.choice(["12,345.60", "-5", " 1,,0 ", " ", None]), BAD_NUMBERS, 0.95
        ),
        "paid_emi_count": _inject_noise(
            rng, rng.choice(["0", "0.0", "1", "2", None]), ["-1", "1.5", *BAD_NUMBERS]
        ),
        "city": rng.choice(EDGE_CASE_TEXTS),
        "state_name": rng.choice(["Nord", None]),
        "zone_name": rng.choice(ZONES),
    }


def _random_payments(rng, account_ids):
    rows = [
        {
            "payment_id": payment_id,
            "application_no": _inject_noise(
                rng, _random_key(rng, account_ids), account_ids[10:11], share=0.67
            ),
            "paid_on": _inject_noise(
                rng, _random_day(rng), [None, date(2026, 1, 20)], share=0.95
            ),
            "amount": _inject_noise(
                rng, rng.randrange(1, 9) * 250.25, [None, NAN, INF, -INF, 0.0, -250.25]
            ),
            "pay_mode": rng.choice(["Cash", "", None]),
            "reverses_id": _inject_noise(
                rng,
                None,
                [payment_id, -7, rng.randrange(-1000, 0), rng.randrange(-1000, 0)],
            ),
        }
        for payment_id in rng.sample(range(-1000, 0), 800)
    ]
    return rows + rng.choices(rows, k=80)


def _random_trial_assignment(rng, account_ids):
    return {
        "application_no": _random_key(rng, account_ids),
        "assigned_on": _inject_noise(
            rng, _random_day(rng) - timedelta(days=rng.choice([0, 7, 14])), [None]
        ),
        "arm": _inject_noise(
            rng, rng.choice(["Visit", "Control"]), ["visit", "Control ", None]
        ),
        "visited_on": rng.choice([None, _random_day(rng)]),
        "dpd_bucket": rng.choice([0, 30, None, rng.randrange(-99, 0)]),
        "bounce_status": rng.choice(["Cleared", "", None]),
        "category": rng.choice(["Salaried", "all", None]),
        "mob": rng.choice([None, -1, 7]),
    }
