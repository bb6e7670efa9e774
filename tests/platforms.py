"""Two small platform datasets. All users, payments and invalid values are synthetic test data."""

import random
from datetime import datetime, timedelta


def make_example_tables():
    """Return tables for nine users with hand-computable features and labels. Times are in days."""
    return {
        "platform_users": [
            (1, 0, 301, 2, 50.0),
            (2, 0, 302, 0, 0.0),
            (3, 0, 303, 1, 10.0),
            (4, 0, 304, 0, 5.0),
            (5, 0, 302, 0, 0.0),
            (6, 0, 306, 0, 0.0),
            (7, 0, 307, 3, 20.0),
            (8, 0, 308, 1, 0.0),
            (100, 0, 400, 0, 0.0),
        ],
        "payments": [
            (1, 1, 10, "Pool", "paid", 10, 3),
            (2, 1, 20, "Pool", "paid", 20, 18),
            (3, 1, 10, "Pool", None, 30, 45),
            (4, 1, 20, "Pool", "paid", 40, 75),
            (5, 1, 10, "Pool", "failed", 99, 1),
            (6, 1, 10, "User", "paid", 99, 2),
            (7, 2, 10, "Pool", "paid", 5, 6),
            (8, 2, 20, "Pool", "paid", 15, 66),
            (9, 3, 10, "Pool", "paid", 10, 33),
            (10, 3, 10, "Pool", "paid", 10, 48),
            (11, 3, 10, "Pool", "paid", 10, 60),
            (12, 4, 30, "Pool", "paid", 25, 63),
            (13, 5, 20, "Pool", "paid", 8, 93),
            (14, 6, 10, "Pool", "paid", 7, 9),
            (15, 7, 40, "Pool", "paid", 12, 120),
            (16, 7, 10, "Pool", "paid", 6, 150),
            (17, 8, 99, "Pool", "paid", 50, 3),
            (18, 8, 40, "Pool", "paid", 4, 33),
            (19, 8, 40, "Pool", "paid", 6, 90),
            (20, 8, 40, "Pool", "paid", 8, None),
            (21, 100, 10, "Pool", "paid", 9, 3),
        ],
        "invitations": [
            (1, 1, 10, 0, 1),
            (2, 1, 20, 15, 16),
            (3, 2, 10, 0, 1),
            (4, 2, 20, 60, 61),
            (5, 3, 10, 30, 31),
            (6, 4, 30, 60, 61),
            (7, 5, 20, 90, 120),
            (8, 7, 40, 0, 1),
            (9, 7, 10, 30, 31),
            (10, 7, 10, 45, 46),
            (11, 8, 99, 0, 1),
            (12, 8, 40, 30, 31),
            (13, 100, 10, 0, 900),
        ],
        "pools": [(10, "gift"), (20, "trip"), (30, "sport"), (40, None)],
    }


_TEXTS = [
    None,
    "",
    " ",
    "plain",
    ' a,"b" ',
    "back\\slash\\",
    "two\r\nlines\n",
    "\x00é😀",
    '""',
]
_CATEGORIES = [
    "gift",
    "trip",
    "sport",
    "charity",
    "Gift",
    "trip ",
    "fête",
    "😀",
    "￮",
    "",
    None,
]
_STATUSES = ["paid"] * 8 + ["failed", "Failed", "failed ", "", None]
_RECEIVERS = ["Pool"] * 15 + ["pool", "Pool ", "Wallet", None]
_AMOUNTS = [None, 0, 5, -5, 5, 12.34, 0.01, 99999999999999.5]
_WALLET_BALANCES = [0.0, 1.5, -3.25, 1e6, 0.1, 7.0] * 4 + [
    float("nan"),
    float("inf"),
    -float("inf"),
]


def make_dirty_tables(seed=1, n_users=150):
    """Generate tables with ties, duplicates, nulls, orphaned keys, and skew on one user and pool."""
    rng = random.Random(seed)
    pool_ids = range(-3, n_users // 3)

    def random_timestamp(min_step=0, max_step=70):
        # The 15-day grid starts in a New York DST gap and lands exactly on the label thresholds.
        days = 15 * rng.randint(min_step, max_step)
        microseconds = rng.choice([0] * 5 + [1])
        return datetime(2021, 3, 14, 2, 30) + timedelta(
            days=days, microseconds=microseconds
        )

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 25)
        return rng.sample(rows, len(rows))

    def make_payment(pay_id, user_id, pool_id, min_step=0):
        attributes = (
            rng.choice(_RECEIVERS),
            rng.choice(_STATUSES),
            rng.choice(_AMOUNTS),
        )
        timestamps = (
            maybe_null(random_timestamp(min_step, min_step + 12)),
            maybe_null(random_timestamp(0, 3), 0.2),
        )
        return (
            pay_id,
            user_id,
            maybe_null(pool_id, 0.03),
            *attributes,
            *timestamps,
            rng.choice(_TEXTS),
        )

    ids = iter(rng.sample(range(2**40, 2**40 + 10**6), 200 * n_users))
    users, payments, invitations = [], [], []
    for user_id in range(-5, n_users):
        signup_step = rng.randint(0, 60)
        if user_id % 19:
            last_sign_in_at = maybe_null(random_timestamp(0, 900), 0.04)
            users.append(
                (
                    user_id,
                    random_timestamp(signup_step, signup_step + 1),
                    last_sign_in_at,
                    user_id % 4,
                    rng.choice(_WALLET_BALANCES),
                )
            )
        candidate_pools = [
            pool_id for pool_id in pool_ids if abs(pool_id - user_id // 3) <= 2
        ] + [0]
        user_pools = (
            pool_ids
            if user_id == 7
            else rng.sample(
                candidate_pools, rng.randint(0, min(4, len(candidate_pools)))
            )
        )
        for pool_id in user_pools:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 4])):
                invitation_times = (
                    random_timestamp(signup_step, signup_step + 4),
                    random_timestamp(signup_step - 2, signup_step + 2),
                )
                invitations.append(
                    (
                        next(ids),
                        maybe_null(user_id, 0.03),
                        maybe_null(pool_id, 0.03),
                        *invitation_times,
                    )
                )
            payments += [
                make_payment(next(ids), user_id, pool_id, signup_step)
                for _ in range(rng.randint(0, 4))
            ]

    payments_to_upsert = rng.choices(payments[::3], k=n_users)
    payments_to_upsert += [(next(ids), *row[1:]) for row in payments[::9]] * 2
    scores = [None, -1.0, float("nan"), 0.0, 0.5, 1.0, 1.5, 0.25]
    scored_cases = [
        (
            next(ids),
            run,
            outcome,
            rng.choice([*scores, *[rng.random()] * 8]),
            maybe_null(random_timestamp(0, 5)),
        )
        for run, outcomes in {
            "a": [0, 1, 1, None, -1],
            "A": [0, 1],
            "ones": [1],
            "": [0],
        }.items()
        for outcome in rng.choices(outcomes, k=40 * len(outcomes))
    ]
    return {
        "platform_users": users,
        "payments": add_duplicates_and_shuffle(payments),
        "invitations": add_duplicates_and_shuffle(invitations),
        "pools": [
            (
                pool_id,
                rng.choice(_CATEGORIES),
                rng.choice(_TEXTS),
                maybe_null(random_timestamp()),
            )
            for pool_id in pool_ids
            if pool_id % 9 != 4
        ],
        "payment_updates": add_duplicates_and_shuffle(
            [(next(ids), *make_payment(*row[:3])) for row in payments_to_upsert]
        ),
        "scored_cases": add_duplicates_and_shuffle(
            [*scored_cases, (next(ids), "lone", 1, 0.7, random_timestamp())]
        ),
    }
