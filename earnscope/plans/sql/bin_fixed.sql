SELECT row_id, age_band, childs_band, prestg10_band FROM bands
