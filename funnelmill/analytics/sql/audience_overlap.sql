-- uses: leads
WITH audiences AS (
    SELECT campaign, contact, count(*) OVER (PARTITION BY campaign) AS size
    FROM (SELECT DISTINCT campaign, contact FROM leads WHERE campaign IS NOT NULL AND contact IS NOT NULL)
)
SELECT
    a.campaign AS campaign_a,
    b.campaign AS campaign_b,
    a.size AS contacts_a,
    b.size AS contacts_b,
    count(*) AS shared_contacts,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.contact = b.contact AND a.campaign < b.campaign
GROUP BY a.campaign, b.campaign, a.size, b.size
HAVING count(*) >= 2
