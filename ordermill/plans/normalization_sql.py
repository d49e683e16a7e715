"""DuckDB SQL equivalents of the `normalization` jobs. Ids follow natural key order, nulls last."""

EXTRACT_CHILD_TABLE = """
    SELECT row_number() OVER (ORDER BY emp_id) AS phone_id, phone, NULL::VARCHAR AS details, emp_id
    FROM employees
"""

EXTRACT_MANY_TO_MANY = """
    WITH numbered AS (
        SELECT emp_id, post, dense_rank() OVER (ORDER BY post NULLS LAST) AS post_id FROM employees
    )
    SELECT row_number() OVER (ORDER BY emp_id) AS id, post_id, emp_id AS employee_id, post
    FROM numbered WHERE post IS NOT NULL
    UNION ALL
    SELECT DISTINCT NULL, post_id, NULL, post FROM numbered WHERE post IS NULL
"""

EXTRACT_LOOKUP = """
    SELECT location_id, street, house_number, apartment,
           if(area IS NULL, NULL, dense_rank() OVER (ORDER BY area NULLS LAST))::VARCHAR AS area_id,
           area AS area_name
    FROM locations
"""

APPEND_PHONE_NUMBERS = f"""
    SELECT *, false AS appended FROM ({EXTRACT_CHILD_TABLE})
    UNION ALL
    SELECT (SELECT count(*) FROM employees) + row_number() OVER (
               ORDER BY emp_id NULLS LAST, phone NULLS LAST, details NULLS LAST
           ),
           phone, details, emp_id, true
    FROM new_phones
    WHERE (emp_id IS NULL OR emp_id IN (SELECT emp_id FROM employees))
      AND (length(rtrim(phone, ' ')) > 100 OR length(rtrim(details, ' ')) > 256) IS NOT TRUE
"""
