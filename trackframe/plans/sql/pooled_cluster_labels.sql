SELECT ind, shifted_ts, c, core FROM $pooled_clusters
