SELECT * FROM sale_lines WHERE year(purchase_day) BETWEEN 2016 AND 2018
