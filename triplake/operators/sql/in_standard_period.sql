wall_clock BETWEEN TIMESTAMP '2013-06-01' AND TIMESTAMP '2015-06-01'
