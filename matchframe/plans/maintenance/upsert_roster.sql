WITH incoming AS (
  FROM player_records
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
)
SELECT {PLAYER: #},
       CASE WHEN EXISTS (FROM players p WHERE p.id = i.id AND p.team_id IS NOT DISTINCT FROM i.team_id)
            THEN 'updated'
            WHEN EXISTS (FROM players p WHERE p.id = i.id) THEN 'moved'
            ELSE 'inserted' END AS action
FROM incoming i
UNION ALL
SELECT DISTINCT {PLAYER: #}, 'kept' FROM players ANTI JOIN incoming USING (id)
