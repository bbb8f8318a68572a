WITH counts AS MATERIALIZED $visitor_counts
SELECT a.ind AS ind_a, b.ind AS ind_b, a.n_matches AS n_a_at_b, b.n_matches AS n_b_at_a,
       least(a.n_matches / b.n_matches, b.n_matches / a.n_matches) AS reciprocity
FROM counts a JOIN counts b ON a.ind = b.owner_ind AND b.ind = a.owner_ind AND a.ind < b.ind
