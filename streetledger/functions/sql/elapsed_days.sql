((epoch_us(closed_date) - epoch_us(created_date)) / 86400e6)
