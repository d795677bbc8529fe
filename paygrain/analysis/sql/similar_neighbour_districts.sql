WITH mixes AS (
    SELECT district_id, county_id, primary_role, count(*) AS n,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY district_id)) AS norm
    FROM listed_primaries JOIN districts USING (district_id) WHERE primary_role <> ''
    GROUP BY district_id, county_id, primary_role
)
SELECT district_id,
       (row_number() OVER (PARTITION BY district_id ORDER BY round(similarity, 9) DESC, peer_id))::INT AS place,
       peer_id, shared_roles, similarity
FROM (SELECT a.district_id, b.district_id AS peer_id, count(*) AS shared_roles,
             sum(a.n * b.n) / max(a.norm * b.norm) AS similarity
      FROM mixes a JOIN mixes b USING (county_id, primary_role) WHERE a.district_id <> b.district_id GROUP BY ALL)
QUALIFY place <= 3
