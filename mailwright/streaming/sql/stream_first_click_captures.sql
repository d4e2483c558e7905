SELECT * FROM ${first_click_captures}
