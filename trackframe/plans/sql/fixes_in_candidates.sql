WITH candidates AS MATERIALIZED (
    SELECT {owner_ind: ind, area_rank: area_rank} AS g, area_year, hull FROM $ranked_candidates
)
SELECT g.owner_ind, g.area_rank, ind, ts, sunpos FROM $season_in_hulls
