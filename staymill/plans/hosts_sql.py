"""DuckDB SQL equivalents of the jobs in `staymill.plans.hosts`."""

from staymill.plans.hosts import HOME_CAPS
from staymill.plans.shared_sql import RAW_CTES, SHORT_TERM_HOME, count_if, ratio

HOST_PORTFOLIOS = f"""
SELECT pseudo_host_id, count(*) AS listing_count, count(DISTINCT neighbourhood_id) AS neighbourhood_count,
    {count_if(SHORT_TERM_HOME)} AS short_term_homes, avg(review_scores_rating) AS mean_rating,
    first(neighbourhood_id ORDER BY local_count DESC, neighbourhood_id) AS main_neighbourhood_id,
    rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM (
    SELECT *, count(*) OVER (PARTITION BY pseudo_host_id, neighbourhood_id) AS local_count FROM listing_facts)
GROUP BY pseudo_host_id
"""

HOST_CONCENTRATION = f"""
WITH holdings AS (
    SELECT neighbourhood_id, count(*) AS x, sum(count(*)) OVER (PARTITION BY pseudo_host_id) AS everywhere
    FROM listing_facts GROUP BY neighbourhood_id, pseudo_host_id),
sums AS (
    SELECT neighbourhood_id, CAST(sum(x) AS BIGINT) AS n, count(*) AS h, max(x) AS most,
        sum(x * x) AS squares, sum(CASE WHEN everywhere > 1 THEN x ELSE 0 END) AS multi
    FROM holdings GROUP BY neighbourhood_id),
gaps AS (
    SELECT neighbourhood_id, sum(abs(a.x - b.x)) AS differences
    FROM holdings AS a JOIN holdings AS b USING (neighbourhood_id) GROUP BY neighbourhood_id)
SELECT neighbourhood_id, n AS listing_count, h AS host_count,
    CAST({ratio("100 * multi", "n")} AS DOUBLE) AS multi_listing_percent,
    CAST({ratio("100 * most", "n")} AS DOUBLE) AS top_host_percent,
    CAST({ratio("squares", "n * n")} AS DOUBLE) AS herfindahl,
    CAST({ratio("differences", "2 * h * n")} AS DOUBLE) AS gini
FROM sums JOIN gaps USING (neighbourhood_id)
"""

TOP_HOSTS_PER_NEIGHBOURHOOD = f"""
SELECT neighbourhood_id, CAST(row_number() OVER ranking AS INTEGER) AS place, pseudo_host_id,
    count(*) AS short_term_homes, 100 * count(*) / sum(count(*)) OVER everyone AS share_percent,
    100 * sum(count(*)) OVER ranking / sum(count(*)) OVER everyone AS cumulative_percent
FROM listing_facts WHERE {SHORT_TERM_HOME} GROUP BY neighbourhood_id, pseudo_host_id
WINDOW everyone AS (PARTITION BY neighbourhood_id),
    ranking AS (PARTITION BY neighbourhood_id ORDER BY count(*) DESC, pseudo_host_id)
QUALIFY place <= 5
"""

HOST_CAP_IMPACT = f"""
WITH homes AS (
    SELECT neighbourhood_id, pseudo_host_id, count(*) OVER (PARTITION BY pseudo_host_id) AS everywhere,
        row_number() OVER (PARTITION BY pseudo_host_id, neighbourhood_id) AS local_no
    FROM listing_facts WHERE {SHORT_TERM_HOME})
SELECT neighbourhood_id, cap, count(*) AS short_term_homes,
    count(DISTINCT pseudo_host_id) FILTER (WHERE everywhere > cap) AS hosts_over_cap,
    {count_if("local_no > cap")} AS fewest_freed, {count_if("local_no <= everywhere - cap")} AS most_freed
FROM homes, (SELECT unnest({list(HOME_CAPS)}) AS cap) GROUP BY neighbourhood_id, cap
"""

NEIGHBOURHOOD_HOST_OVERLAP = """
WITH active AS (
    SELECT pseudo_host_id, neighbourhood_id, count(*) OVER (PARTITION BY neighbourhood_id) AS hosts
    FROM listing_facts GROUP BY pseudo_host_id, neighbourhood_id)
SELECT a.neighbourhood_id AS neighbourhood_a, b.neighbourhood_id AS neighbourhood_b, count(*) AS shared_hosts,
    a.hosts AS hosts_a, b.hosts AS hosts_b, count(*) / (a.hosts + b.hosts - count(*)) AS jaccard
FROM active AS a JOIN active AS b USING (pseudo_host_id) WHERE a.neighbourhood_id < b.neighbourhood_id
GROUP BY a.neighbourhood_id, b.neighbourhood_id, a.hosts, b.hosts
"""

HOST_TRANSFER_NETWORKS = f"""
WITH RECURSIVE {RAW_CTES},
held AS (
    SELECT DISTINCT listing_id, host_id
    FROM (SELECT listing_id, host_id FROM valid_rows UNION SELECT listing_id, host_id FROM staged_listings)
    WHERE host_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.host_id, b.host_id AS partner
    FROM held AS a JOIN held AS b USING (listing_id) WHERE a.host_id <> b.host_id),
reached (host_id, origin) AS (
    SELECT host_id, host_id FROM links
    UNION SELECT partner, origin FROM reached JOIN links USING (host_id) WHERE origin < partner),
members AS (SELECT host_id, min(origin) AS network_id FROM reached GROUP BY host_id),
networks AS (
    SELECT network_id, count(DISTINCT host_id) AS network_hosts,
        count(DISTINCT listing_id) AS network_listings
    FROM members JOIN held USING (host_id) GROUP BY network_id)
SELECT * FROM members JOIN networks USING (network_id)
"""
