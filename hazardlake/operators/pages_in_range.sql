SELECT start_row, marker FROM chosen
