"""DuckDB SQL for parsed geocoder responses and the merged lookup."""


def json_number(json_expr: str, path: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN ({json_expr} ->> '{path}')::DOUBLE END"""


RESPONSES_CTE = f"""
bodies AS (
  SELECT DISTINCT request_id, address, answered_at,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
  FROM geocoder_answers
), answers AS (
  SELECT request_id, address, answered_at, doc,
         CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
         CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.results'), 0) END::INTEGER
           AS candidates,
         {json_number('doc', '$.results[0].geometry.location.lat')} AS latitude,
         {json_number('doc', '$.results[0].geometry.location.lng')} AS longitude
  FROM bodies
)"""

MERGED_LOOKUP_SQL = f"""
WITH {RESPONSES_CTE}, newest AS (
  SELECT * FROM answers WHERE status = 'OK' AND candidates > 0
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY answered_at DESC, request_id DESC) = 1
), ranked AS (
  SELECT address, request_id, unnest(range(candidates)) AS place,
         unnest(json_extract(doc, '$.results[*]')) AS candidate
  FROM newest
)
SELECT address, result_rank, latitude, longitude, NULL::BIGINT AS request_id
FROM geocode_lookup ANTI JOIN newest USING (address)
UNION ALL
SELECT address, place::INTEGER, {json_number('candidate', '$.geometry.location.lat')},
       {json_number('candidate', '$.geometry.location.lng')}, request_id
FROM ranked
"""
