"""Labelled lines from which the field for personal data learns.

All lines are made up. ``[kind|text]`` marks personal data in forms that fixed
patterns miss; lines without marks hold things that look alike and are none.
"""

from __future__ import annotations

import re

LINES = """
Write to [email|anna@intranet] or drop by on Monday.
The builds are mailed by [email|root@buildhost] every night.
Ask [email|service(at)example.org] for a new key.
Reports go to [email|m.weber(at)mail.example] and to the archive.
His old account [email|jo-smith@localhost] still gets alerts.
[email|postmaster@mailhub] bounced the message again.
Please copy [email|team.lead(at)office.example] on every reply.
Contact: [email|k_lang(at)example.net]
We forwarded it to [email|sales@frontdesk] yesterday.
Mail [email|r.mora(at)correo.example.com] si falta algo.
Schreiben Sie an [email|info(at)verein.example] oder rufen Sie an.
Cron mails [email|admin@db-server] when the disk is full.
The router answers at [ip|2001:db8::1] after a restart.
Blocked [ip|fe80::1ff:fe23:4567:890a] for an hour.
Login from [ip|2001:db8:85a3::8a2e:370:7334] at noon.
Her session came from [ip|2001:db8:0:1::2f] last night.
Requests of [ip|fd12:3456:789a:1::1] are not logged.
ping [ip|2001:db8:a0b:12f0::1] gave no answer
The proxy [ip|fd00:abcd::17] was replaced.
Adresse [ip|2001:db8:5:6::99] ist gesperrt.
Paid with card [card|4111.1111.1111.1111] on Friday.
The form shows [card|5500.0000.0000.0004] in clear text.
Refund to [card|4012.8888.8888.1881] was refused.
Carte [card|4222.2222.2222.2220] refusée.
Card on file: [card|5105.1051.0510.5100]
He read out [card|4000.0566.5566.5556] over the phone.
Call me on [phone|(030) 5550143] after six.
You can reach the desk at [phone|555-0143-22] until four.
Tel. [phone|0171-5550199] or leave a note.
Ring [phone|8 (912) 555-01-43] in the morning.
Die Praxis hat die Nummer [phone|(0221) 5550-118] bekommen.
Her new number is [phone|0151-5550-177] now.
Fax [phone|(040) 5550-1234] is out of order.
Llame al [phone|(91) 555-01-23] por la tarde.
Appelez le [phone|01-55-50-12-34] avant midi.
For a taxi dial [phone|(212) 555-0187] and wait.
The hotline [phone|0800-555-0100] is free of charge.
[phone|(415) 555-0132] is the number on the door.
Mobile [phone|0160-5550-188] Office [phone|(089) 5550-12]
Texts went to [phone|07700-900-461] all week.
Notruf der Firma: [phone|0172-5550-166]
Telefon [phone|(0341) 555-0190] ist besetzt.
The meeting on 2024-05-17 was moved to 2024-06-01.
From 12:30:45 to 12:31:02 nothing was recorded.
The book has the number 978-3-16-148410-0 on its back.
Order A-2024-00123 was shipped in 2 parcels.
It costs 1,234.50 a month, or 12.000 a year.
Version 1.2.3 replaces 1.2.2-beta and 1.1.
Between 1990-1995 the town grew by 3,200 people.
The odds are 3:2 and the score was 4-1.
See section (4) and table (12) on page 210.
The part number 1234.5678.9012.3456 is printed on the case.
Ticket 1234 5678 9012 3456 was closed.
Follow @newsdesk or @city_hall for more.
Call foo(bar) and then run(x.y) in a loop.
Open http://example.com:8080/a-b and log in.
The file is at C:\\data\\2024-05 or /srv/data-01.
On 17.05.2024 at 09:15 the train left.
Serial 00-14-22-01-23-45 belongs to the printer.
Chapter 3-4-5 deals with that in detail.
The ratio of 16:9 is common, 4:3 is not.
They met at 10:00 and again at 14:30 o'clock.
Add 2+2 and 3-1, then take the mean.
The well-known, long-term plan was a stop-gap.
Invoice 2024-0098-12 is still open.
A total of 1500000 items were counted in 2023.
It weighs 12.5 kg (about 27.6 pounds) without the box.
John 3:16 and Luke 2:1-7 were read aloud.
Room 12-034 is on the left, room 12-035 on the right.
Note: the answer is (a) or (b), never (c).
std::vector and std::map are slower here.
The code is 0x1F:0x2A in both tables.
Lot 555-01 and lot 555-02 were sold.
The law of 1998-12-31 names 3-5 cases.
He wrote: "see you", and left (at last).
Sat 10:15-11:45, Sun 09:00-10:30, Mon closed.
The years 2019-2020-2021 were hard.
That is 50-60 per cent more than in 2010.
Zip code 10115, house 17-19, floor 3.
The sum (1,000,000) was paid in 12 parts.
ISBN 0-306-40615-2 is out of print.
Reference: 2023/45-B, dated 3.4.2023.
Temperatures of -12.5 to +3.0 degrees are usual.
"""

_MARK = re.compile(r"\[(\w+)\|([^\]]*)\]")


def labelled_lines(lines: str, kinds: list[str]) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Each line without its marks, and the ``start, kind, end`` of what they mark."""
    found = []
    for line in lines.strip().split("\n"):
        text, spans, at = "", [], 0
        for mark in _MARK.finditer(line):
            text += line[at:mark.start()]
            spans.append((len(text), kinds.index(mark[1]), len(text) + len(mark[2])))
            text, at = text + mark[2], mark.end()
        found.append((text + line[at:], spans))
    return found
