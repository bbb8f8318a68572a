FROM $fixes_in_candidates WHERE ind != owner_ind
