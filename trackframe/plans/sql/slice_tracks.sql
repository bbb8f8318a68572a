FROM $clean_tracks WHERE cohort = '2020' AND ts::DATE BETWEEN DATE '2020-09-01' AND DATE '2021-03-31'
