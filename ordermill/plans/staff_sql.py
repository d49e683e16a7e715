"""DuckDB SQL equivalents of the `staff` jobs. The hierarchy is traversed one level at a time."""

from ordermill.plans.model_sql import FULL_NAME, TODAY

STAFF_BY_NAME_PATTERN = f"""
    SELECT {FULL_NAME} || if(manager_id IS NULL, ' (начальник)', '') AS display_name
    FROM employees
    WHERE post = 'Курьер' AND ends_with(last_name, 'ва') AND list_has_any(
        [len(regexp_extract_all(part, 'а')) FOR part IN [name, last_name, patronymic]], [1, 2]
    )
"""

STAFF_WITH_MANAGER = """
    SELECT staff.name, if(staff.manager_id IS NULL, 'шеф', boss.name) AS manager_name
    FROM employees staff LEFT JOIN employees boss ON boss.emp_id = staff.manager_id
"""

TEAM_ORDERS = """
    WITH team AS (
        SELECT member.emp_id, member.name
        FROM employees member
        JOIN employees leader ON leader.emp_id IN (member.emp_id, member.manager_id)
        WHERE starts_with(lower(leader.last_name), 'баранов')
    )
    SELECT order_id, name, coalesce(area, 'нет') AS area
    FROM delivery_orders JOIN team USING (emp_id) JOIN locations USING (location_id)
"""

AGE_BY_POST = f"""
    SELECT post AS vacancy, floor(avg(years))::INT AS avg_age,
           min(years)::INT AS min_age, max(years)::INT AS max_age
    FROM (SELECT post, year({TODAY}) - year(birthday) AS years FROM employees)
    WHERE post IS NOT NULL GROUP BY post
"""

# Transitive closure of the hierarchy: each employee paired with themselves and every ancestor.
HIERARCHY_CTE = """
    above(member, emp_id) AS (
        SELECT emp_id, emp_id FROM employees
        UNION
        SELECT member, boss.emp_id
        FROM above JOIN employees staff USING (emp_id)
        JOIN employees boss ON boss.emp_id = staff.manager_id
    )
"""

MANAGEMENT_CHAIN = f"""
    WITH RECURSIVE {HIERARCHY_CTE}, ended(emp_id, status, top_id, depth) AS (
        SELECT emp_id, if(manager_id IS NULL, 'headed', 'broken'), emp_id, 0 FROM employees
        WHERE manager_id IS NULL OR manager_id NOT IN (SELECT emp_id FROM employees)
        UNION ALL
        SELECT staff.emp_id, status, top_id, depth + 1
        FROM ended JOIN employees staff ON staff.manager_id = ended.emp_id
    ), on_loop AS (
        SELECT emp_id FROM employees JOIN above USING (emp_id) WHERE member = manager_id
    )
    FROM ended
    UNION ALL
    SELECT member, 'loop', min(emp_id), NULL FROM above JOIN on_loop USING (emp_id) GROUP BY member
"""

TEAM_TOTALS_ALL_LEVELS = f"""
    WITH RECURSIVE {HIERARCHY_CTE}
    SELECT above.emp_id, count(DISTINCT member) AS team_size, count(order_id) AS assigned_orders,
           count(*) FILTER (exec_date <= delivery_date) AS on_time_orders
    FROM above LEFT JOIN delivery_orders ON delivery_orders.emp_id = member
    GROUP BY ALL
"""
