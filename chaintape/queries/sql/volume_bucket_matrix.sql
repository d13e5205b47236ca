-- with: bucketed
SELECT download_date, symbol,
       (sum(volume) FILTER (bucket = 0))::BIGINT AS b0945,
       (sum(volume) FILTER (bucket = 1))::BIGINT AS b1000,
       (sum(volume) FILTER (bucket = 2))::BIGINT AS b1015,
       (sum(volume) FILTER (bucket = 3))::BIGINT AS b1030,
       (sum(volume) FILTER (bucket = 4))::BIGINT AS b1045,
       (sum(volume) FILTER (bucket = 5))::BIGINT AS b1100,
       (sum(volume) FILTER (bucket = 6))::BIGINT AS b1115,
       (sum(volume) FILTER (bucket = 7))::BIGINT AS b1130,
       (sum(volume) FILTER (bucket = 8))::BIGINT AS b1145,
       (sum(volume) FILTER (bucket = 9))::BIGINT AS b1200,
       (sum(volume) FILTER (bucket = 10))::BIGINT AS b1215,
       (sum(volume) FILTER (bucket = 11))::BIGINT AS b1230,
       (sum(volume) FILTER (bucket = 12))::BIGINT AS b1245,
       (sum(volume) FILTER (bucket = 13))::BIGINT AS b1300,
       (sum(volume) FILTER (bucket = 14))::BIGINT AS b1315,
       (sum(volume) FILTER (bucket = 15))::BIGINT AS b1330,
       (sum(volume) FILTER (bucket = 16))::BIGINT AS b1345,
       (sum(volume) FILTER (bucket = 17))::BIGINT AS b1400,
       (sum(volume) FILTER (bucket = 18))::BIGINT AS b1415,
       (sum(volume) FILTER (bucket = 19))::BIGINT AS b1430,
       (sum(volume) FILTER (bucket = 20))::BIGINT AS b1445,
       (sum(volume) FILTER (bucket = 21))::BIGINT AS b1500,
       (sum(volume) FILTER (bucket = 22))::BIGINT AS b1515,
       (sum(volume) FILTER (bucket = 23))::BIGINT AS b1530,
       (sum(volume) FILTER (bucket = 24))::BIGINT AS b1545,
       (sum(volume) FILTER (bucket = 25))::BIGINT AS b1600
FROM bucketed GROUP BY ALL
