"""Small test tables with frequent edge-case values in every column that allows them.

All data, including names and phone numbers, is synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

CATEGORY_NAMES = [
    "Пицца",
    "ДЕСЕРТЫ",
    "Напитки",
    "Роллы",
    "Горячие напитки",
    "Роллы",
    "",
    None,
]
FIRST_NAMES = ["Анна", "Варвара", "Олег", "Anna", "", " ", "🙂"]
LAST_NAMES = ["Карасаева", "Лисова", "ЛИСОВА", "Лисова ", "Лисов", ""]
DESCRIPTIONS = [
    "МОЦАРЕЛЛА",
    "сыр\nмоцарелла, Базилик",
    "мoцарелла",
    "я" * 3000 + "базилик",
    "%_",
]
PRICES = "-110 -0.01 0 0.01 0.5 1 45 60 110 180 455 460 510 510.10 560 999.99 1000 3000 9000000000"
QUANTITIES = [-1, 0, 1, 1, 1, 2, 3, 9, 10, 100, 101, 2**31 - 1]
FLAGS = ["0", "0", "1", "1", "2", "", " "]
STATES = ["END"] * 6 + [
    "CANCEL",
    "CANCEL",
    "end",
    "END ",
    "Cancel",
    "PENDING",
    "NEW",
    "",
]
LONG_TEXTS = [
    "я" * 100,
    "я" * 101,
    "я" * 100 + "   ",
    "🙂" * 100,
    "я" * 100 + "\t",
    "я" * 257,
]
AREAS = [
    "Октябрьский",
    "Октябрьский",
    "октябрьский",
    "Октябрьский",
    "",
    "1",
    "я" * 101,
]
STREETS = ["улица КИРОВА", "Красноармейская Кирова", "проспект Мира", "", " "]

# Month and year boundaries, and times that are nonexistent or ambiguous under daylight saving.
TIMES = [
    "1969-12-31 23:59:59.999999",
    "2022-07-31 23:30",
    "2022-08-15 12:00",
    "2023-03-12 02:10",
    "2023-06-01 00:00",
    "2023-09-30 23:59:59.999999",
    "2023-11-05 01:10",
    "2024-03-10 01:40",
    "2024-07-01 00:00",
    "2024-08-15 12:00",
    "2024-10-21 00:00",
    "2024-11-01 00:00",
    "2024-11-30 23:59:59.999999",
]
DELAYS = [timedelta(seconds=seconds) for seconds in (-7200, -600, 0, 0.000001, 1500.5)]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables. Only primary keys are unique and non-null."""
    rng = Random(seed)

    def sample_nullable(choices):
        return None if rng.random() < 0.08 else rng.choice(choices)

    def sample_foreign_key(ids):
        return ids[0] if rng.random() < 0.3 else sample_nullable([*ids, 777])

    def sample_name_fields():
        choices_by_field = {
            "name": FIRST_NAMES,
            "last_name": LAST_NAMES,
            "patronymic": FIRST_NAMES,
        }
        return {
            field: sample_nullable(choices)
            for field, choices in choices_by_field.items()
        }

    def sample_phone():
        return sample_nullable(["+7 (000) 000-00-00", "+70000000000", "", *LONG_TEXTS])

    def sample_order_fields():
        ordered_at = datetime.fromisoformat(rng.choice(TIMES))
        due_at = ordered_at + timedelta(minutes=rng.choice([-5, 0, 40, 40, 60]))
        return {
            "cust_id": sample_foreign_key(customer_ids),
            "emp_id": sample_foreign_key(employee_ids),
            "location_id": sample_foreign_key(location_ids),
            "order_date": sample_nullable([ordered_at]),
            "delivery_date": sample_nullable([due_at]),
            "exec_date": sample_nullable([None, *(due_at + delay for delay in DELAYS)]),
            "order_state": sample_nullable(STATES),
        }

    category_ids = list(range(1, len(CATEGORY_NAMES) + 1))
    product_ids = [*range(1, 40), -3, 0, 100, 2**40]
    unsold_product_ids = range(1000, 1400)
    customer_ids, employee_ids, location_ids = (
        list(range(1, size)) for size in (20, 30, 16)
    )
    order_ids = [*range(2**32, 2**32 + 200), -1, 0, 2**63 - 1]

    products = [
        {
            "product_id": key,
            "product_name": sample_nullable(["Маргарита", "Морс", "Эклер", "", " "]),
            "description": sample_nullable(DESCRIPTIONS),
            "category_id": sample_foreign_key(category_ids),
            "price": sample_nullable([Decimal(price) for price in PRICES.split()]),
            "hot": sample_nullable(FLAGS),
            "vegan": sample_nullable(FLAGS),
        }
        for key in [*product_ids, *unsold_product_ids]
    ]
    employees = [
        {
            "emp_id": key,
            **sample_name_fields(),
            "manager_id": sample_foreign_key(employee_ids),
            "post": sample_nullable(
                ["Курьер", "Курьер", "Курьер", "курьер", "", "я" * 101]
            ),
            "phone": sample_phone(),
            "birthday": sample_nullable(
                [date(1901, 1, 1), date(2000, 2, 29), date(2030, 12, 31)]
            ),
        }
        for key in employee_ids
    ]
    employees[0]["last_name"] = "БАРАНОВА"
    # Add a dangling manager reference, a self-reference, and a cycle with a report leading into it.
    for key, manager_id in {2: 777, 3: 2, 4: 4, 5: 6, 6: 7, 7: 8, 8: 6}.items():
        employees[key - 1]["manager_id"] = manager_id
    locations = [
        {
            "location_id": key,
            "street": sample_nullable(STREETS),
            "house_number": sample_nullable(["1", "7а", "", "9" * 30]),
            "apartment": sample_nullable(["5", ""]),
            "area": sample_nullable(AREAS),
        }
        for key in location_ids
    ]
    # Duplicate some products and locations under different ids.
    for rows, key in ((products, "product_id"), (locations, "location_id")):
        for source_idx, duplicate_idx in ((0, 8), (0, 9), (1, 10), (2, 11)):
            rows[duplicate_idx] = rows[source_idx] | {key: rows[duplicate_idx][key]}
    order_lines = [
        {
            "order_id": sample_foreign_key(order_ids),
            "product_id": sample_foreign_key(product_ids),
            "quantity": quantity,
        }
        for quantity in (sample_nullable(QUANTITIES) for _ in range(1200))
    ]
    updates = [
        {
            "update_id": key,
            "changed_at": datetime.fromisoformat(rng.choice(TIMES)),
            "is_deleted": rng.random() < 0.3,
            "order_id": rng.choice([*order_ids[:20], 777, 778]),
            **sample_order_fields(),
        }
        for key in rng.sample(range(1000), 60)
    ]
    phones = [
        {
            "emp_id": sample_foreign_key(employee_ids),
            "phone": sample_phone(),
            "details": sample_nullable(LONG_TEXTS),
        }
        for _ in range(40)
    ]
    return {
        "categories": [
            {"category_id": key, "category_name": name}
            for key, name in zip(category_ids, CATEGORY_NAMES)
        ],
        "products": products,
        "customers": [{"cust_id": key, **sample_name_fields()} for key in customer_ids],
        "employees": employees,
        "locations": locations,
        "delivery_orders": [
            {"order_id": key, **sample_order_fields()} for key in order_ids
        ],
        "order_details": order_lines + order_lines[:100],
        "order_updates": updates + updates[:10],
        "new_phones": phones + phones[:10],
    }
