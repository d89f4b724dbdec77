WITH RECURSIVE sightings AS (
    SELECT DISTINCT id, lower(trim(email, ' ')) AS contact
    FROM (SELECT id, email FROM funnel_raw UNION ALL SELECT id, email FROM funnel_updates)
    WHERE contact <> ''
),
links AS (
    SELECT DISTINCT a.contact AS one_end, b.contact AS other_end
    FROM sightings a JOIN sightings b USING (id)
    WHERE trim(id, ' ') <> ''
),
reachable AS (
    SELECT contact, contact AS other FROM sightings
    UNION
    SELECT contact, other_end FROM reachable JOIN links ON one_end = other
)
SELECT contact, min(other) AS person, count(*) AS addresses FROM reachable GROUP BY contact
