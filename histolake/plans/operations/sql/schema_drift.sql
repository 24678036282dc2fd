WITH documents AS (
    SELECT *, CASE WHEN json_valid(schema_json) THEN schema_json END AS document
    FROM schema_snapshots),
readable AS (
    SELECT *, lag(snapshot_id) OVER (PARTITION BY site ORDER BY taken_at, snapshot_id) AS previous_id
    FROM documents WHERE json_type(document, '$.fields') = 'ARRAY'),
entries AS (
    SELECT snapshot_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM (SELECT snapshot_id, json_extract(document, '$.fields[*]') AS fields FROM readable)),
fields AS (
    SELECT snapshot_id AS owner, field ->> 'name' AS field_name, field ->> 'type' AS type,
           field ->> 'nullable' AS nullable
    FROM entries WHERE (field ->> 'name') IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY snapshot_id, field ->> 'name')),
before AS (SELECT snapshot_id, fields.* FROM readable JOIN fields ON owner = previous_id),
after AS (SELECT owner AS snapshot_id, * FROM fields)
SELECT snapshot_id, field_name, site, previous_id,
       CASE WHEN before.owner IS NULL THEN 'added' WHEN after.owner IS NULL THEN 'removed'
            WHEN before.type IS DISTINCT FROM after.type THEN 'retyped'
            WHEN before.nullable IS DISTINCT FROM after.nullable THEN 'nullability'
       END AS change_kind,
       before.type AS old_type, after.type AS new_type
FROM before FULL JOIN after USING (snapshot_id, field_name) JOIN readable USING (snapshot_id)
WHERE previous_id IS NOT NULL AND change_kind IS NOT NULL
